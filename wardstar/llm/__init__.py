"""Operators for building language-model training corpora.

Each module holds one operator, which takes and returns DataFrames, and at its
end the query that applies it to the tables of a source folder:

  langid          language of each document, by a recurrent network over bytes
  simhash         near-duplicate groups, by bit distance between fingerprints
  substrings      passages repeated from earlier documents, and their removal
  decontaminate   benchmark passages found in documents, by a positional index
  pieces          SentencePiece ids with the byte span of every piece
  toxicity        toxicity scores from character n-grams
  sharding        even shards by size, in key order
  tokenfiles      token ids in compressed files with random access
  chat            chat transcripts with a loss mask
  neighbours      approximate nearest neighbours by inner product
  whitening       vectors with uncorrelated components of equal variance
  wordpairs       BPE ids by an index of token pairs, for vocabularies that mark word ends
  negatives       hard negatives for anchors, by exact inner products
"""

import sys

from pyspark import cloudpickle

# Tasks carry these modules' functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
