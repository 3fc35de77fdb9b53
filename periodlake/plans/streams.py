"""Streaming jobs over a deployment folder, run until they have caught up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from periodlake.session import work_folder
from periodlake.streaming.landing_stream import run_fingerprint_stream, run_ingest_stream, table_glob


def stream_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of landed files, kept current as pieces arrive (streamed from the landing tables)."""
    return run_fingerprint_stream(
        spark,
        table_glob(os.path.join(folder, "source_lines.parquet")),
        table_glob(os.path.join(folder, "source_files.parquet")),
        work_folder(spark, "stream-fingerprints"),
    )


def stream_ingest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of landed text files, kept current as pieces arrive."""
    return run_ingest_stream(
        spark,
        table_glob(os.path.join(folder, "source_lines.parquet")),
        os.path.join(folder, "source_files.parquet"),
        work_folder(spark, "stream-ingest"),
    )
