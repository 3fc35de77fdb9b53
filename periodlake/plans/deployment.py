"""A deployment's tables and the derived views every job starts from.

:class:`Deployment` wraps the input tables of one folder and derives, once
per instance, the catalog, the landing view, the manifest and the build
index.  Small derived tables are settled (materialized) on first use so the
plans that read them stay small.
"""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.constants import RECIPE
from periodlake.functions.csvtext import column_names
from periodlake.operators import planning
from periodlake.session import settle
from periodlake.sources import catalog as cat
from periodlake.sources.control import read_build_index, read_manifest, require_valid_manifest
from periodlake.sources.formats import Landing
from periodlake.sources.tables import Tables, load_tables


class Deployment:
    """Lazy, memoized views over one folder of input tables."""

    def __init__(self, spark: SparkSession, folder: str, recipe: str = RECIPE):
        self.spark = spark
        self.tables: Tables = load_tables(spark, folder)
        self.recipe = recipe

    # --- catalog ------------------------------------------------------------
    @cached_property
    def families(self) -> DataFrame:
        return self.tables.families

    @cached_property
    def catalog(self) -> DataFrame:
        return settle(cat.scan_catalog(self.tables.catalog_entries, self.families))

    @cached_property
    def located(self) -> DataFrame:
        return cat.locate_sources(self.catalog, self.tables.source_files)

    @cached_property
    def single_months(self) -> DataFrame:
        """Catalog months with one resource: family, period, resource_id, url, path, landed."""
        return settle(cat.single_resource_months(self.catalog, self.tables.source_files))

    # --- landing ------------------------------------------------------------
    @cached_property
    def landing(self) -> Landing:
        return Landing(self.tables.source_files, self.source_lines)

    @cached_property
    def source_lines(self) -> DataFrame:
        return self.tables.source_lines

    def restricted_to(self, paths: DataFrame, source_lines: DataFrame | None = None) -> Deployment:
        """This deployment with its landing view limited to ``paths`` (a ``path`` column).

        Catalog, control tables and digests are shared; everything derived
        from the landing (formats, heads, records, verdicts) covers only those
        files, so a run that converts a few months reads and parses only them.
        What this deployment has derived from its own landing is kept for them.
        ``source_lines`` are the pieces to read them from, if not the whole landing's.
        """
        sub = copy.copy(self)
        sub.__dict__ = {k: v for k, v in self.__dict__.items() if k not in ("landing", "all_fingerprints")}
        whole = self.landing
        if source_lines is not None:
            sub.__dict__["source_lines"] = source_lines
            whole = Landing(self.tables.source_files, source_lines)
        sub.__dict__["landing"] = whole.only(paths)
        return sub

    @cached_property
    def month_digests(self) -> DataFrame:
        """Single-resource months with the digest of their landed file."""
        landed_paths = self.single_months.where("landed").select("path")
        fps = self.landing.fingerprints(landed_paths)
        return settle(planning.months_with_digest(self.single_months, fps))

    @cached_property
    def all_fingerprints(self) -> DataFrame:
        return settle(self.landing.fingerprints())

    def fingerprint(self, paths: DataFrame) -> DataFrame:
        return self.landing.fingerprints(paths)

    # --- control tables -----------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        """The manifest; a malformed one raises here, whatever columns are read later."""
        require_valid_manifest(self.tables.manifest_entries)
        return read_manifest(self.tables.manifest_entries)

    @cached_property
    def build_index(self) -> DataFrame:
        return read_build_index(self.tables.build_records)

    @cached_property
    def current_builds(self) -> DataFrame:
        return self.build_index.where(F.col("conversion") == F.lit(self.recipe))

    # --- plans --------------------------------------------------------------
    def plan(self, manifest: DataFrame | None = None, force: bool = False) -> DataFrame:
        return planning.plan_changes(self.month_digests, self.manifest if manifest is None else manifest,
                                     self.recipe, force)

    @cached_property
    def reusable(self) -> DataFrame:
        return settle(planning.reusable_builds(self.month_digests, self.build_index, self.tables.lake_files,
                                               self.recipe))


def convertible_files(landing: Landing) -> DataFrame:
    """(path, kind, rows, columns, header) of every landed file that converts.

    A CSV file converts when it is lossless and has a header; an archive when
    it holds exactly one CSV member that does; a workbook when a header row is
    found.  columns counts the added period column.
    """
    csv = landing.lossless.where("lossless").join(
        landing.heads.where("has_header").select("path", "header"), "path", "inner"
    ).select("path", F.lit("CSV").alias("kind"), "records", "header_fields", "header")
    zips = landing.member_lossless.where("lossless").join(
        landing.member_heads.where("has_header").select("path", "header"), "path", "inner"
    ).select("path", F.lit("ZIP").alias("kind"), "records", "header_fields", "header")
    wb_rows = landing.workbook_cells().groupBy("path").agg(F.count(F.lit(1)).alias("__n"))
    wbs = landing.workbook_heads.join(wb_rows, "path", "left").select(
        "path",
        F.lit("XLSX").alias("kind"),
        F.coalesce("__n", F.lit(0)).cast("long").alias("records"),
        F.col("width").alias("header_fields"),
        F.transform("header", lambda h: F.coalesce(h, F.lit(""))).alias("header"),
    )
    return csv.unionByName(zips).unionByName(wbs).select(
        "path",
        "kind",
        F.col("records").cast("long").alias("rows"),
        (F.col("header_fields") + 1).cast("long").alias("columns"),
        "header",
    )


def build_stats(d: Deployment) -> DataFrame:
    """Build record of every landed single-resource month that converts.

    parquet_bytes is unknown until the month is written (null here) and
    built_at is the time of the query.
    """
    files = settle(convertible_files(d.landing))
    months = d.month_digests.where("landed")
    return months.join(files, "path", "inner").select(
        "family",
        "period",
        F.col("digest").alias("source_sha256"),
        F.col("url").alias("source_url"),
        "resource_id",
        "rows",
        "columns",
        F.lit(None).cast("long").alias("parquet_bytes"),
        F.lit(d.recipe).alias("conversion"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("built_at"),
    )


def month_columns(d: Deployment) -> DataFrame:
    """(family, period, path, names) of every month of :func:`build_stats`, columns named as in its Parquet file."""
    files = convertible_files(d.landing).select("path", column_names(F.col("header")).alias("names"))
    return settle(d.month_digests.where("landed").join(files, "path").select("family", "period", "path", "names"))


def file_verdicts(d: Deployment) -> DataFrame:
    """One verdict per listed file: format, encoding, delimiter, header width, verdict.

    verdict, first match: empty, legacy_xls, archive_members (an archive
    without exactly one CSV member), no_header, extra_fields or single_field
    (lossless check), else ok.  An accepted archive is judged by its member.
    """
    from periodlake.sources.landing import encoding_of

    L = d.landing
    csv_enc = L.text_encodings.select("path", F.col("encoding").alias("__e"))
    csv_head = L.heads.select("path", F.col("delimiter").alias("__d"), F.col("header_fields").alias("__hf"),
                              F.col("has_header").alias("__hh"))
    csv_ll = L.lossless.select("path", F.col("reason").alias("__r"))
    arch = L.archive_status.select("path", "accepted")
    mem = (
        L.member_facts.select("path", encoding_of(F.col("utf8_ok"), F.col("cp1252_ok")).alias("__me"))
        .join(L.member_heads.select("path", F.col("delimiter").alias("__md"),
                                    F.col("header_fields").alias("__mhf"), F.col("has_header").alias("__mhh")),
              "path", "left")
        .join(L.member_lossless.select("path", F.col("reason").alias("__mr")), "path", "left")
    )
    wb = L.workbook_heads.select("path", F.lit(True).alias("__wbh"))
    in_cat = d.located.where("landed").select("path", F.lit(True).alias("__cat")).distinct()
    j = (
        L.detected.join(csv_enc, "path", "left").join(csv_head, "path", "left").join(csv_ll, "path", "left")
        .join(arch, "path", "left").join(mem, "path", "left").join(wb, "path", "left").join(in_cat, "path", "left")
    )
    det = F.col("detected")
    is_csv = det == "CSV"
    ok_zip = (det == "ZIP") & F.coalesce(F.col("accepted"), F.lit(False))
    no_header = (
        (is_csv & ~F.coalesce("__hh", F.lit(False)))
        | ((det == "XLSX") & F.col("__wbh").isNull())
        | (ok_zip & ~F.coalesce("__mhh", F.lit(False)))
    )
    reason = F.when(is_csv, F.col("__r")).when(ok_zip, F.col("__mr"))
    verdict = (
        F.when(det == "EMPTY", "empty")
        .when(det == "XLS", "legacy_xls")
        .when((det == "ZIP") & ~ok_zip, "archive_members")
        .when(no_header, "no_header")
        .when(reason.isNotNull(), reason)
        .otherwise("ok")
    )
    return settle(j.select(
        "path",
        "detected",
        F.when(is_csv, F.col("__e")).when(ok_zip, F.col("__me")).alias("encoding"),
        F.when(is_csv, F.col("__d")).when(ok_zip, F.col("__md")).alias("delimiter"),
        F.when(is_csv, F.col("__hf")).when(ok_zip, F.col("__mhf")).cast("int").alias("header_fields"),
        verdict.alias("verdict"),
        F.coalesce(F.col("__cat"), F.lit(False)).alias("in_catalog"),
    ))
