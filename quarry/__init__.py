"""quarry: batch and streaming analytics on Spark DataFrames.

Four workloads, each a set of DataFrame -> DataFrame operators plus jobs that
read and write tables:

* traffic  -- per-phone upload/download totals from tab-separated gateway logs
* ratings  -- typed loading of '::'-delimited user/movie/rating text and the
  segment, top-k and model-based questions asked of it
* index    -- inverted indexes with term frequencies over a tree of text files
* cells    -- a sparse wide-column table (row key, family, qualifier, version)
  kept as Parquet, with bulk upserts, gets, scans, row deletes and
  per-family version retention
"""

__version__ = "0.1.0"
