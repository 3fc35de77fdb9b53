"""periodlake: lossless, incremental publishing of monthly open-data drops on Spark.

Landed source files (CSV in mixed encodings and delimiters, XLSX workbooks,
ZIP archives) become an all-text Parquet lake with one directory per
(family, month), a manifest that records where each month came from, and a
local build cache that lets unchanged months be skipped.  Every operator is a
DataFrame transformation; the jobs in :mod:`periodlake.plans.jobs` chain them.

Subpackages
-----------
functions   column expressions (periods, CSV field splitting)
sources     scans of the landing area, the lake listing and the control tables
operators   planning, merging and upkeep operators over those tables
plans       end-to-end jobs: convert, publish, sample, dry run
streaming   Structured Streaming variants of fingerprinting and ingest
"""

from periodlake.constants import RECIPE

__all__ = ["RECIPE"]
