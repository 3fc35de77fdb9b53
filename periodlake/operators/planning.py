"""Deciding which months need work.

The planners compare what landed (source digests) with what is published
(the manifest) or built (the build index) and give every catalog month an
upload flag and a reason.  They are joins on (family, period) followed by an
ordered ``when`` chain: the first matching rule wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlake.constants import (
    REASON_FORCED,
    REASON_NEW,
    REASON_NOT_CACHED,
    REASON_NOT_DOWNLOADED,
    REASON_RECIPE_CHANGED,
    REASON_SAMPLE,
    REASON_SOURCE_CHANGED,
    REASON_UNCHANGED,
    RECIPE,
)
from periodlake.sources.control import month_files, month_path

PLAN_COLUMNS = ["family", "period", "upload", "reason", "digest"]


def months_with_digest(months: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Catalog months with the digest of their landed file (null if not landed).

    ``months`` has family, period, path, landed; ``fingerprints`` has path, digest.
    """
    digests = fingerprints.select("path", "digest")
    return months.join(digests, "path", "left").select(
        "family",
        "period",
        "resource_id",
        "url",
        "path",
        "landed",
        F.when(F.col("landed"), F.col("digest")).alias("digest"),
    )


def plan_changes(months: DataFrame, manifest: DataFrame, recipe: str = RECIPE, force: bool = False) -> DataFrame:
    """Upload flag and reason per month against the manifest.

    Rules, first match wins: not landed -> not_downloaded; no manifest entry ->
    new; other source hash -> source_changed; other recipe -> recipe_changed;
    forced -> forced; else unchanged (no upload).  ``months`` comes from
    :func:`months_with_digest`; ``manifest`` from ``read_manifest``.
    """
    entries = manifest.select(
        "family", "period", F.col("source_sha256").alias("__sha"), F.col("conversion").alias("__conv"),
        F.lit(True).alias("__claimed"),
    )
    joined = months.join(entries, ["family", "period"], "left")
    reason = (
        F.when(~F.col("landed"), F.lit(REASON_NOT_DOWNLOADED))
        .when(F.col("__claimed").isNull(), F.lit(REASON_NEW))
        .when(F.col("__sha") != F.col("digest"), F.lit(REASON_SOURCE_CHANGED))
        .when(F.col("__conv") != F.lit(recipe), F.lit(REASON_RECIPE_CHANGED))
        .when(F.lit(force), F.lit(REASON_FORCED))
        .otherwise(F.lit(REASON_UNCHANGED))
    )
    return joined.select(
        "family",
        "period",
        (reason != F.lit(REASON_UNCHANGED)).alias("upload"),
        reason.alias("reason"),
        "digest",
    )


def reusable_builds(
    months: DataFrame, build_index: DataFrame, lake_files: DataFrame, recipe: str = RECIPE
) -> DataFrame:
    """Whether each landed month has a valid local build to reuse.

    Valid: the build index has the key with the same source hash and the
    current recipe, and the build root lists the month file with exactly the
    recorded size.
    """
    landed = months.where(F.col("digest").isNotNull()).select("family", "period", "digest")
    records = build_index.where(F.col("conversion") == F.lit(recipe)).select(
        "family", "period", F.col("source_sha256").alias("__sha"), F.col("parquet_bytes").alias("__bytes")
    )
    matching = landed.join(records, ["family", "period"], "inner").where(F.col("__sha") == F.col("digest"))
    files = month_files(lake_files, "build").select(F.col("path").alias("__path"), F.col("size").alias("__size"))
    present = matching.join(
        files,
        (month_path(F.col("family"), F.col("period")) == F.col("__path")) & (F.col("__size") == F.col("__bytes")),
        "left_semi",
    ).select("family", "period", F.lit(True).alias("__ok"))
    return landed.join(present, ["family", "period"], "left").select(
        "family", "period", F.coalesce(F.col("__ok"), F.lit(False)).alias("reusable")
    )


def plan_sample(months: DataFrame, reusable: DataFrame, force: bool = False) -> DataFrame:
    """Plan of a local sample run, without any manifest.

    Not landed -> not_cached (no upload); reusable and not forced -> unchanged;
    else sample (upload).
    """
    joined = months.join(reusable, ["family", "period"], "left")
    reuse = F.coalesce(F.col("reusable"), F.lit(False)) & ~F.lit(force)
    reason = (
        F.when(~F.col("landed"), F.lit(REASON_NOT_CACHED))
        .when(reuse, F.lit(REASON_UNCHANGED))
        .otherwise(F.lit(REASON_SAMPLE))
    )
    return joined.select(
        "family", "period", (reason == F.lit(REASON_SAMPLE)).alias("upload"), reason.alias("reason"), "digest"
    )


def limit_plan(plan: DataFrame, n: int | None) -> DataFrame:
    """Keep the plan up to and including its n-th upload in (family, period) order.

    Skipped months count toward nothing but are kept before the cut.  With
    fewer than n uploads, or n of 0 or None, the whole plan is kept.  The cut
    key is found with a top-n (each partition keeps only its first n uploads),
    so only n keys reach the driver.
    """
    if not n:
        return plan
    first = (
        plan.where("upload")
        .select("family", "period")
        .orderBy("family", "period")
        .limit(n)
        .agg(F.count(F.lit(1)).alias("k"), F.max(F.struct("family", "period")).alias("cut"))
        .first()
    )
    if first is None or first["k"] < n:
        return plan
    cut_family, cut_period = first["cut"]["family"], first["cut"]["period"]
    return plan.where(
        (F.col("family") < F.lit(cut_family))
        | ((F.col("family") == F.lit(cut_family)) & (F.col("period") <= F.lit(cut_period)))
    )


def month_range(spark, first: str, last: str) -> DataFrame:
    """One-column DataFrame (period) of every month from first to last, inclusive."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("interval 1 month")
            )
        ).alias("d")
    ).select(F.date_format("d", "yyyy-MM").alias("period"))


def unmatched_periods(requested: DataFrame | Iterable[str], catalog: DataFrame) -> DataFrame:
    """Requested periods that no in-scope catalog row has, each once, sorted.

    Any row here fails the run.  Compute it before a limit is applied.
    """
    if not isinstance(requested, DataFrame):
        spark = catalog.sparkSession
        requested = spark.createDataFrame([(p,) for p in requested], "period string")
    req = requested.select(F.col(requested.columns[0]).alias("period")).where(F.col("period").isNotNull())
    return req.join(catalog.select("period"), "period", "left_anti").distinct().orderBy("period")
