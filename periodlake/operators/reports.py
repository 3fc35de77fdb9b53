"""Reports over the catalog, the manifest, the build cache and the lake.

Each is one aggregation or a few joins over control tables; none reads the
landed bytes except through digests or dialects passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlake.constants import CACHE_WARN_BYTES, RECIPE
from periodlake.sources.control import MANIFEST_COLUMNS, month_files, month_path, partition_keys


def period_collisions(catalog: DataFrame) -> DataFrame:
    """Months that more than one catalog resource claims, with the sorted resource ids."""
    return (
        catalog.groupBy("family", "period")
        .agg(F.array_sort(F.collect_set("resource_id")).alias("resource_ids"))
        .select("family", "period", F.size("resource_ids").cast("long").alias("resources"), "resource_ids")
        .where(F.col("resources") > 1)
    )


def published_families(manifest: DataFrame, families: DataFrame) -> DataFrame:
    """Known families with published data, sorted, with title and data glob."""
    have = manifest.select("family").distinct()
    return (
        have.join(families.select("family", "title"), "family", "inner")
        .select("family", "title", F.concat(F.lit("data/"), F.col("family"), F.lit("/*.parquet")).alias("data_glob"))
        .orderBy("family")
    )


def cache_usage(lake_files: DataFrame, warn_bytes: int = CACHE_WARN_BYTES) -> DataFrame:
    """Files and bytes of Parquet files in the build cache, and whether they reach the warning."""
    parquet = lake_files.where((F.col("root") == "build") & F.col("path").endswith(".parquet"))
    total = F.coalesce(F.sum(F.col("size").cast("long")), F.lit(0)).cast("long")
    return parquet.agg(F.count(F.lit(1)).alias("files"), total.alias("bytes")).select(
        "files", "bytes", (F.col("bytes") >= F.lit(warn_bytes)).alias("warn")
    )


def recipe_census(manifest: DataFrame, recipe: str = RECIPE) -> DataFrame:
    """Published months per family and recipe stamp, with adopted counts."""
    return manifest.groupBy("family", "conversion").agg(
        F.count(F.lit(1)).alias("months"), F.count_if(F.col("adopted")).alias("adopted")
    ).select("family", "conversion", "months", "adopted", (F.col("conversion") == F.lit(recipe)).alias("current"))


def lake_bytes_by_family(lake_files: DataFrame, families: DataFrame) -> DataFrame:
    """Files and bytes per (root, known family) of month files."""
    keyed = partition_keys(lake_files, families).where(F.col("key").isNotNull())
    sized = keyed.join(lake_files.select("root", "path", "size"), ["root", "path"], "inner")
    return sized.groupBy("root", "family").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.col("size").cast("long")).alias("bytes")
    )


def stale_manifest_claims(manifest: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Manifest entries whose published file is missing or has another size."""
    files = month_files(lake_files, "dest").select(F.col("path").alias("__path"), F.col("size").alias("listed_size"))
    joined = manifest.withColumn("__path", month_path(F.col("family"), F.col("period"))).join(
        files, "__path", "left"
    )
    problem = F.when(F.col("listed_size").isNull(), "missing_file").when(
        F.col("parquet_bytes").isNotNull() & (F.col("parquet_bytes") != F.col("listed_size")), "size_mismatch"
    )
    return joined.select("family", "period", problem.alias("problem"), "parquet_bytes", "listed_size").where(
        F.col("problem").isNotNull()
    )


def registry_mismatches(registry: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Registry digests that differ from the landed bytes' digest (landed files only)."""
    reg = registry.select(
        "family", "filename", F.col("digest").alias("registry_digest"),
        F.concat(F.lit("files/"), F.col("family"), F.lit("/"), F.col("filename")).alias("path"),
    ).distinct()
    return reg.join(fingerprints.select("path", F.col("digest").alias("file_digest")), "path", "inner").where(
        F.col("registry_digest") != F.col("file_digest")
    ).select("family", "filename", "registry_digest", "file_digest")


def month_status_board(
    plan: DataFrame, manifest: DataFrame, reusable: DataFrame, lake_files: DataFrame
) -> DataFrame:
    """One status row per planned month across landing, manifest, build cache and lake."""
    claimed = manifest.select("family", "period", F.lit(True).alias("__claimed"), F.col("parquet_bytes").alias("__mb"))
    build = month_files(lake_files, "build").select(F.col("path").alias("__p"), F.lit(True).alias("build_present"))
    dest = month_files(lake_files, "dest").select(F.col("path").alias("__p"), F.col("size").alias("__ds"))
    base = (
        plan.join(claimed, ["family", "period"], "left")
        .join(reusable, ["family", "period"], "left")
        .withColumn("__p", month_path(F.col("family"), F.col("period")))
        .join(build, "__p", "left")
        .join(dest, "__p", "left")
    )
    return base.select(
        "family",
        "period",
        F.col("digest").isNotNull().alias("landed"),
        F.coalesce(F.col("__claimed"), F.lit(False)).alias("claimed"),
        "reason",
        F.coalesce(F.col("reusable"), F.lit(False)).alias("reusable"),
        F.coalesce(F.col("build_present"), F.lit(False)).alias("build_present"),
        F.col("__ds").isNotNull().alias("published"),
        F.when(F.col("__ds").isNotNull() & F.col("__mb").isNotNull(), F.col("__ds") == F.col("__mb")).alias(
            "size_match"
        ),
    )


def _month_index(period) -> F.Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def family_coverage(families: DataFrame, catalog: DataFrame, located: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per family: catalog months, range, gaps inside the range, landed and claimed months."""
    cat = catalog.groupBy("family").agg(
        F.count_distinct("period").alias("months"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    landed = located.where("landed").groupBy("family").agg(F.count_distinct("period").alias("landed"))
    claimed = manifest.groupBy("family").agg(F.count(F.lit(1)).alias("claimed"))
    span = _month_index(F.col("last_period")) - _month_index(F.col("first_period")) + 1
    return (
        families.select("family")
        .join(cat, "family", "left")
        .join(landed, "family", "left")
        .join(claimed, "family", "left")
        .select(
            "family",
            F.coalesce("months", F.lit(0)).cast("long").alias("months"),
            "first_period",
            "last_period",
            F.coalesce(span - F.col("months"), F.lit(0)).cast("long").alias("gaps"),
            F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
            F.coalesce("claimed", F.lit(0)).cast("long").alias("claimed"),
        )
    )


def header_history(months: DataFrame, dialects: DataFrame) -> DataFrame:
    """Distinct header layouts per family with the months that use them."""
    joined = months.select("family", "period", "path").join(dialects.select("path", "header"), "path", "inner")
    return joined.groupBy("family", "header").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("months"),
    ).select(
        "family", "header", (F.size("header") + 1).cast("int").alias("columns"), "first_period", "last_period", "months"
    )


def summarize_run(outcomes: DataFrame, unmatched: DataFrame, reusable: DataFrame | None = None) -> DataFrame:
    """One-row summary of a run's outcomes.

    written_bytes sums parquet_bytes of uploads without error that were not
    reused; reused_bytes sums parquet_bytes of skipped months whose build is
    reusable.  status is 'failed' on any failure or unmatched period.
    """
    o = outcomes
    if reusable is not None:
        o = o.join(reusable.select("family", "period", F.col("reusable").alias("__reusable")), ["family", "period"], "left")
    else:
        o = o.withColumn("__reusable", F.lit(False))
    # Outcomes and unmatched periods go through one aggregation, tagged by side.
    tagged = o.select(
        F.lit(False).alias("__unmatched"),
        "upload", "error", "note", "adopted", "reused", "parquet_bytes", "__reusable",
    ).unionByName(
        unmatched.select(
            F.lit(True).alias("__unmatched"),
            F.lit(None).cast("boolean").alias("upload"),
            F.lit(None).cast("string").alias("error"),
            F.lit(None).cast("string").alias("note"),
            F.lit(None).cast("boolean").alias("adopted"),
            F.lit(None).cast("boolean").alias("reused"),
            F.lit(None).cast("long").alias("parquet_bytes"),
            F.lit(None).cast("boolean").alias("__reusable"),
        )
    )
    out = ~F.col("__unmatched")
    zero = F.lit(0).cast("long")
    written = F.when(
        out & F.col("upload") & F.col("error").isNull() & ~F.coalesce("reused", F.lit(False)), F.col("parquet_bytes")
    )
    reused = F.when(out & ~F.col("upload") & F.coalesce("__reusable", F.lit(False)), F.col("parquet_bytes"))
    summary = tagged.agg(
        F.count_if(out & F.col("upload")).alias("uploads"),
        F.count_if(out & ~F.col("upload")).alias("skips"),
        F.count_if(out & F.col("error").isNotNull()).alias("failures"),
        F.count_if(out & F.col("note").isNotNull()).alias("notes"),
        F.count_if(out & F.coalesce(F.col("adopted"), F.lit(False))).alias("adoptions"),
        F.coalesce(F.sum(written), zero).cast("long").alias("written_bytes"),
        F.coalesce(F.sum(reused), zero).cast("long").alias("reused_bytes"),
        F.count_if(F.col("__unmatched")).alias("unmatched"),
    )
    return summary.select(
        "uploads", "skips", "failures", "notes", "adoptions", "written_bytes", "reused_bytes", "unmatched",
        F.when((F.col("failures") > 0) | (F.col("unmatched") > 0), "failed").otherwise("ok").alias("status"),
    )


def manifest_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """added / updated / same / removed per key between two manifests (nulls equal nulls)."""
    fields = [c for c in MANIFEST_COLUMNS if c not in ("family", "period")]
    b = before.select("family", "period", F.struct(*fields).alias("__b"))
    a = after.select("family", "period", F.struct(*fields).alias("__a"))
    j = b.join(a, ["family", "period"], "full")
    change = (
        F.when(F.col("__b").isNull(), "added")
        .when(F.col("__a").isNull(), "removed")
        .when(~F.col("__b").eqNullSafe(F.col("__a")), "updated")
        .otherwise("same")
    )
    return j.select("family", "period", change.alias("change"))


def shared_sources(catalog: DataFrame, located: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Sources that different catalog months share, by URL or by the bytes that landed.

    Columns: kind ('url' or 'bytes'), source (the URL or the digest), months
    ('family/period', sorted) and families (how many).  Empty files don't count
    as shared bytes.
    """
    urls = catalog.select(F.lit("url").alias("kind"), F.col("url").alias("source"), "family", "period")
    landed = located.where("landed").join(fingerprints.where("bytes > 0").select("path", "digest"), "path").select(
        F.lit("bytes").alias("kind"), F.col("digest").alias("source"), "family", "period")
    months = urls.unionByName(landed).groupBy("kind", "source").agg(
        F.sort_array(F.collect_set(F.concat("family", F.lit("/"), "period"))).alias("months"),
        F.count_distinct("family").alias("families"))
    return months.where(F.size("months") > 1).select("kind", "source", "months", "families")
