"""Token ids of whole texts, encoding each distinct word of a task once."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

#: A space is a sure border only behind a character that is neither white space nor its stand-in.
_RUN = re.compile(" (?<=[\\s▁] )")
_BORDER = re.compile("(?<=[^\\s▁]) ")
#: Longer parts, and texts with fewer repeats than that, gain nothing from being kept.
LONGEST = 64
KEPT = 500_000
AT_ONCE = 500
_BEFORE = "."


class PartEncoder:
    """Encodes as `encode` does, for tokenizers in which no token goes on from a word into a space.

    Then what stands before a space has no effect on what follows. Texts are cut
    there, and the ids of short parts are kept as bytes (little-endian, 32 bits each).
    `opens` tells of each id whether its token begins with a space.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], opens: np.ndarray):
        self.encode, self.opens, self.kept = encode, opens, {}
        self.skipped = len(encode(_BEFORE))

    def _ids(self, text: str) -> np.ndarray:
        return np.asarray(self.encode(text), "<u4")

    def _alone(self, part: str) -> bytes:
        return self._ids(f"{_BEFORE} {part}")[self.skipped :].tobytes()

    def _learn(self, parts: list[str]) -> None:
        """Keeps the ids of parts that hold no space, encoded as one text and cut where tokens open with one."""
        ids = self._ids(f"{_BEFORE} {' '.join(parts)}")[self.skipped :]
        cuts = np.flatnonzero(self.opens[ids])
        if len(cuts) == len(parts):
            data, cuts = ids.tobytes(), [*(cuts * 4).tolist(), len(ids) * 4]
            self.kept.update(zip(parts, (data[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)), strict=True))
        else:
            self.kept.update((part, self._alone(part)) for part in parts)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        cut = [_BORDER.split(text) if text.startswith(" ") or _RUN.search(text) else text.split(" ") for text in texts]
        firsts = [parts.pop(0) for parts in cut]
        used = set().union(*cut)
        if len(self.kept) > KEPT:
            # Frequent parts are among those of any texts, so they stay.
            self.kept = {part: self.kept[part] for part in used.intersection(self.kept)}
        new = used.difference(self.kept)
        plain = [part for part in new if len(part) <= LONGEST and part.strip() == part != "" and " " not in part and "▁" not in part]
        for k in range(0, len(plain), AT_ONCE):
            self._learn(plain[k : k + AT_ONCE])
        once = new.difference(plain)
        self.kept.update((part, self._alone(part)) for part in once)
        found = [self._ids(first).tobytes() + b"".join(map(self.kept.__getitem__, parts)) for first, parts in zip(firsts, cut, strict=True)]
        for part in once:
            del self.kept[part]
        return found
