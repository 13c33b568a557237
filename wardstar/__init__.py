"""wardstar: a hospital-records warehouse built on Spark DataFrames.

The package loads raw hospital extracts, cleans and deduplicates them into a
staging layer, builds a star schema of visits and prescriptions, answers
operational and billing reports, runs data-quality checks, writes partitioned
Parquet and JDBC outputs, and ingests a patient-event topic exactly once with
Structured Streaming.

Layout:
  functions/  column expressions shared by every layer (trimming, date keys, ages, exact rounding)
  sources/    table specs, raw-extract readers, CSV export, versioned layer publication, sinks
  operators/  reusable DataFrame operators (per-key dedup, data-quality checks, date-range expansion)
  plans/      the warehouse models and reports: staging, marts, reports, quality, lake, events
  streaming/  Structured Streaming jobs over the patient-event topic
  jobs.py     one entry point per named query, taking (spark, source_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
