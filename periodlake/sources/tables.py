"""Loading the input tables of a deployment from one folder of Parquet files.

The folder holds one ``<name>.parquet`` per table.  Loading is lazy: each
query's projection and filters reach the Parquet scan, so a query reads only
the columns it uses.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "families",
    "catalog_entries",
    "source_files",
    "source_lines",
    "digest_registry",
    "manifest_entries",
    "build_records",
    "lake_files",
)


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the input tables found under one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    @property
    def families(self) -> DataFrame:
        return self.table("families")

    @property
    def catalog_entries(self) -> DataFrame:
        return self.table("catalog_entries")

    @property
    def source_files(self) -> DataFrame:
        return self.table("source_files")

    @property
    def source_lines(self) -> DataFrame:
        return self.table("source_lines")

    @property
    def digest_registry(self) -> DataFrame:
        return self.table("digest_registry")

    @property
    def manifest_entries(self) -> DataFrame:
        return self.table("manifest_entries")

    @property
    def build_records(self) -> DataFrame:
        return self.table("build_records")

    @property
    def lake_files(self) -> DataFrame:
        return self.table("lake_files")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
