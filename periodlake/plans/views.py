"""Read-only jobs over a deployment's tables.

Each function takes ``(spark, folder)`` - the folder holding the input
tables - and returns a DataFrame; none writes to the lake or the manifest.
They are what an operator runs to inspect the landing area, plan a run or
audit the published state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.constants import PERIOD_COLUMN
from periodlake.operators import planning, reports, upkeep
from periodlake.plans.deployment import Deployment
from periodlake.sources import catalog as cat
from periodlake.sources import control, text

# The request used by :func:`select_scope_benefits`: the benefit families over
# 2024 and 2025.
BENEFIT_FAMILY_PREFIX = "beneficios_"
SCOPE_FIRST, SCOPE_LAST = "2024-01", "2025-12"
# Months a full-history run asks for, plus one far-future month that no
# catalog has (it must be reported as unmatched).
REQUEST_FIRST, REQUEST_LAST, REQUEST_EXTRA = "2002-01", "2026-12", "2099-01"
# Upload budget of a bounded run.
RUN_LIMIT = 25


# --- catalog -----------------------------------------------------------------

def scan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).catalog


def normalize_periods(spark: SparkSession, folder: str) -> DataFrame:
    return cat.normalize_periods(Deployment(spark, folder).tables.catalog_entries)


def period_from_name(spark: SparkSession, folder: str) -> DataFrame:
    return cat.periods_from_names(Deployment(spark, folder).tables.catalog_entries)


def select_scope_benefits(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of the benefit families for 2024-2025 (a typical scoped run)."""
    d = Deployment(spark, folder)
    fams = d.families.where(F.col("family").startswith(BENEFIT_FAMILY_PREFIX)).select("family")
    months = planning.month_range(spark, SCOPE_FIRST, SCOPE_LAST)
    return cat.select_scope(d.catalog, fams, months)


def locate_sources(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).located


def period_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.period_collisions(Deployment(spark, folder).catalog)


def unmatched_periods(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    requested = planning.month_range(spark, REQUEST_FIRST, REQUEST_LAST).unionByName(
        spark.createDataFrame([(REQUEST_EXTRA,)], "period string")
    )
    return planning.unmatched_periods(requested, d.catalog)


def family_coverage(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return reports.family_coverage(d.families, d.catalog, d.located, d.manifest)


# --- landing -----------------------------------------------------------------

def fingerprint_sources(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).landing.fingerprints()


def sniff_formats(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    labels = d.catalog.select("resource_id", F.col("format").alias("label"))
    landed = d.located.where("landed").join(labels, "resource_id", "inner")
    joined = landed.join(d.landing.detected, "path", "inner")
    return joined.select(
        "family",
        "period",
        "resource_id",
        "path",
        "label",
        "detected",
        F.when(F.col("detected") != "EMPTY", F.col("label") != F.col("detected")).alias("mislabeled"),
    )


def resolve_encodings(spark: SparkSession, folder: str) -> DataFrame:
    from periodlake.sources.landing import resolve_encodings as resolve

    return resolve(Deployment(spark, folder).landing.facts)


def detect_dialects(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).landing.heads.select(*text.DIALECT_COLUMNS)


def header_names(spark: SparkSession, folder: str) -> DataFrame:
    return text.header_names(Deployment(spark, folder).landing.heads)


def check_lossless(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).landing.lossless


def _has_header(d: Deployment) -> DataFrame:
    """(path, detected, has_header) for every listed file."""
    L = d.landing
    csv = L.heads.select("path", F.col("has_header").alias("__csv"))
    wb = L.workbook_heads.select("path", F.lit(True).alias("__wb"))
    j = L.detected.join(csv, "path", "left").join(wb, "path", "left")
    has = (
        F.when(F.col("detected") == "EMPTY", F.lit(False))
        .when(F.col("detected") == "CSV", F.coalesce("__csv", F.lit(False)))
        .when(F.col("detected") == "XLSX", F.coalesce("__wb", F.lit(False)))
    )
    return j.select("path", "detected", has.alias("has_header"))


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    landed = d.located.where("landed")
    return landed.join(_has_header(d), "path", "inner").select(
        "family", "period", "resource_id", "has_header", F.col("has_header").alias("ok")
    )


def read_text_csv(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).landing.text_cells()


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).landing.workbook_cells()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).landing.member_cells()


def archive_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Archives without exactly one tabular member, with their member lists."""
    status = Deployment(spark, folder).landing.archive_status
    return status.where(~F.col("accepted")).select("path", "members", "tabular")


def stamp_period(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    cells = d.landing.text_cells()
    resources = d.located.where("landed").select("path", F.col("period").alias(PERIOD_COLUMN))
    return cells.join(resources, "path", "inner").select("path", "record_no", PERIOD_COLUMN)


def registry_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return reports.registry_mismatches(d.tables.digest_registry, d.landing.fingerprints())


# --- control tables ------------------------------------------------------------

def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).manifest


def read_build_index(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).build_index


def list_published(spark: SparkSession, folder: str) -> DataFrame:
    return control.list_published(Deployment(spark, folder).tables.lake_files)


def partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return control.partition_keys(d.tables.lake_files, d.families)


def upsert_builds_into_manifest(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return upkeep.upsert_manifest(d.manifest, control.builds_as_manifest(d.current_builds))


def published_families(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return reports.published_families(d.manifest, d.families)


def recipe_census(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recipe_census(Deployment(spark, folder).manifest)


def stale_manifest_claims(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return reports.stale_manifest_claims(d.manifest, d.tables.lake_files)


def cache_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cache_usage(Deployment(spark, folder).tables.lake_files)


def lake_bytes_by_family(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return reports.lake_bytes_by_family(d.tables.lake_files, d.families)


# --- planning ------------------------------------------------------------------

def plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).plan()


def reusable_builds(spark: SparkSession, folder: str) -> DataFrame:
    return Deployment(spark, folder).reusable


def plan_sample(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return planning.plan_sample(d.month_digests, d.reusable)


def limit_plan(spark: SparkSession, folder: str) -> DataFrame:
    return planning.limit_plan(Deployment(spark, folder).plan(), RUN_LIMIT)


def previous_columns(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return upkeep.previous_columns(d.month_digests.select("family", "period"), d.manifest)


def column_drift(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    builds = control.builds_as_manifest(d.current_builds)
    baseline = upkeep.upsert_manifest(d.manifest, builds)
    return upkeep.column_drift(d.current_builds, baseline)


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return upkeep.build_batches(d.tables.lake_files, d.families)


def month_status_board(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return reports.month_status_board(d.plan(), d.manifest, d.reusable, d.tables.lake_files)


def header_history(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    months = d.month_digests.where("landed").select("family", "period", "path")
    return reports.header_history(months, d.landing.heads)


def publish_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The default run: what a push would do and why, writing nothing.

    A malformed manifest stops the run before anything else is computed.
    """
    d = Deployment(spark, folder)
    control.require_valid_manifest(d.tables.manifest_entries)
    return d.plan()


# --- orphans and pruning -------------------------------------------------------

def find_orphans(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return upkeep.find_orphans(d.tables.lake_files, d.families, d.manifest)


def adopt_orphans(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    orphans = upkeep.find_orphans(d.tables.lake_files, d.families, d.manifest)
    return upkeep.adopt_orphans(orphans, d.single_months, d.tables.digest_registry, d.fingerprint, d.recipe)


def orphans_needing_download(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    orphans = upkeep.find_orphans(d.tables.lake_files, d.families, d.manifest)
    return upkeep.orphans_needing_download(orphans, d.single_months, d.tables.digest_registry, d.fingerprint)


def prune_candidates(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return upkeep.prune_candidates(d.build_index, d.manifest, d.tables.lake_files, d.recipe)


def prune_build_cache_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes a prune would free (nothing is deleted)."""
    d = Deployment(spark, folder)
    return upkeep.prune_build_cache(d.build_index, d.manifest, d.tables.lake_files)


def build_stats(spark: SparkSession, folder: str) -> DataFrame:
    from periodlake.plans.deployment import build_stats as stats

    return stats(Deployment(spark, folder))


# --- reference SQL -------------------------------------------------------------
# DuckDB SQL over the input tables (registered as views under their names)
# that states the result of the queries above where plain SQL can; the tests
# compare each query with its statement.

MONTH_PATH_SQL = r"'^data/([^/]+)/([^/]+)\.parquet$'"

MANIFEST_AS_READ_SQL = """
SELECT family, period,
       coalesce(source_sha256, '') AS source_sha256, coalesce(source_url, '') AS source_url,
       coalesce(resource_id, '') AS resource_id, rows, columns, parquet_bytes,
       coalesce(conversion, '') AS conversion, coalesce(adopted, false) AS adopted
FROM manifest_entries
"""

BUILD_INDEX_AS_READ_SQL = """
SELECT family, period, source_sha256, coalesce(source_url, '') AS source_url,
       coalesce(resource_id, '') AS resource_id, coalesce(rows, 0) AS rows, coalesce(columns, 0) AS columns,
       coalesce(parquet_bytes, 0) AS parquet_bytes, coalesce(conversion, '') AS conversion,
       coalesce(built_at, '') AS built_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY family, period ORDER BY coalesce(built_at, '') DESC) AS rn
  FROM build_records WHERE source_sha256 IS NOT NULL AND source_sha256 <> ''
) WHERE rn = 1
"""

PUBLISHED_MONTH_FILES_SQL = f"""
SELECT path, regexp_extract(path, {MONTH_PATH_SQL}, 1) AS family,
       regexp_extract(path, {MONTH_PATH_SQL}, 2) AS period, size
FROM lake_files WHERE root = 'dest' AND regexp_matches(path, {MONTH_PATH_SQL})
"""

LAKE_PATH_KEYS_SQL = f"""
SELECT l.root, l.path,
       CASE WHEN f.family IS NOT NULL THEN regexp_extract(l.path, {MONTH_PATH_SQL}, 1) END AS family,
       CASE WHEN f.family IS NOT NULL THEN regexp_extract(l.path, {MONTH_PATH_SQL}, 2) END AS period,
       CASE WHEN f.family IS NOT NULL THEN regexp_extract(l.path, {MONTH_PATH_SQL}, 1) || '/' ||
            regexp_extract(l.path, {MONTH_PATH_SQL}, 2) END AS key
FROM lake_files l
LEFT JOIN families f
  ON regexp_matches(l.path, {MONTH_PATH_SQL}) AND f.family = regexp_extract(l.path, {MONTH_PATH_SQL}, 1)
"""

BUILD_CACHE_USAGE_SQL = """
SELECT count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes,
       coalesce(sum(size), 0) >= 5368709120 AS warn
FROM lake_files WHERE root = 'build' AND path LIKE '%.parquet'
"""

RECIPE_CENSUS_SQL = f"""
SELECT family, conversion, count(*) AS months, count(*) FILTER (WHERE adopted) AS adopted,
       conversion = 'v1|dtype=str|compression=zstd|period=str' AS current
FROM ({MANIFEST_AS_READ_SQL}) GROUP BY family, conversion
"""

LAKE_BYTES_BY_FAMILY_SQL = f"""
SELECT root, family, count(*) AS files, sum(size)::BIGINT AS bytes
FROM ({LAKE_PATH_KEYS_SQL}) k JOIN lake_files USING (root, path)
WHERE key IS NOT NULL GROUP BY root, family
"""

STALE_MANIFEST_CLAIMS_SQL = f"""
SELECT m.family, m.period,
       CASE WHEN l.size IS NULL THEN 'missing_file' ELSE 'size_mismatch' END AS problem,
       m.parquet_bytes, l.size AS listed_size
FROM ({MANIFEST_AS_READ_SQL}) m
LEFT JOIN (SELECT path, max(size) AS size FROM lake_files WHERE root = 'dest' GROUP BY path) l
  ON l.path = 'data/' || m.family || '/' || m.period || '.parquet'
WHERE l.size IS NULL OR (m.parquet_bytes IS NOT NULL AND m.parquet_bytes <> l.size)
"""

PUBLISHED_FAMILIES_SQL = """
SELECT DISTINCT m.family, f.title, 'data/' || m.family || '/*.parquet' AS data_glob
FROM manifest_entries m JOIN families f USING (family) ORDER BY 1
"""

ORPHANED_MONTHS_SQL = f"""
SELECT k.path, k.family, k.period, l.size
FROM ({LAKE_PATH_KEYS_SQL}) k JOIN lake_files l USING (root, path)
WHERE k.root = 'dest' AND k.key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM manifest_entries m WHERE m.family = k.family AND m.period = k.period)
ORDER BY k.path
"""

PRUNABLE_BUILDS_SQL = f"""
SELECT b.family, b.period, 'data/' || b.family || '/' || b.period || '.parquet' AS path, l.size
FROM ({BUILD_INDEX_AS_READ_SQL}) b
JOIN ({MANIFEST_AS_READ_SQL}) m
  ON m.family = b.family AND m.period = b.period AND m.source_sha256 = b.source_sha256
JOIN (SELECT path, max(size) AS size FROM lake_files WHERE root = 'build' GROUP BY path) l
  ON l.path = 'data/' || b.family || '/' || b.period || '.parquet'
WHERE b.conversion = 'v1|dtype=str|compression=zstd|period=str'
  AND m.conversion = 'v1|dtype=str|compression=zstd|period=str'
"""

PRUNE_TOTALS_SQL = f"""
SELECT count(*) AS files, coalesce(sum(size), 0)::BIGINT AS bytes FROM ({PRUNABLE_BUILDS_SQL})
"""

MANIFEST_WITH_CURRENT_BUILDS_SQL = f"""
WITH m AS ({MANIFEST_AS_READ_SQL}),
     b AS (SELECT * FROM ({BUILD_INDEX_AS_READ_SQL})
           WHERE conversion = 'v1|dtype=str|compression=zstd|period=str')
SELECT family, period, source_sha256, source_url, resource_id, rows, columns, parquet_bytes, conversion, false AS adopted
FROM b
UNION ALL
SELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.family = m.family AND b.period = m.period)
"""


def shared_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog months that would publish the same file as another one."""
    d = Deployment(spark, folder)
    return reports.shared_sources(d.catalog, d.located, d.all_fingerprints)
