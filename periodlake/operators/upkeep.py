"""Upkeep of the lake: merging, orphans, pruning, column drift and batches.

All of these work on control tables (about one row per month), joined on
(family, period).  Windows partition by family; a family holds at most one
row per month, so no window partition grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodlake.constants import BATCH_MAX_BYTES, BATCH_MAX_FILES, RECIPE
from periodlake.session import settle
from periodlake.sources.control import MANIFEST_COLUMNS, lake_months, month_files, month_path
from periodlake.sources.files import LakeFS


def upsert_manifest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Keyed merge: a key in ``updates`` takes the update's row; nothing is removed.

    ``updates`` must hold each key once.  Applying the same updates twice gives
    the same result.
    """
    cols = [c for c in current.columns]
    kept = current.join(updates.select("family", "period"), ["family", "period"], "left_anti")
    return kept.unionByName(updates.select(*cols))


def find_orphans(lake_files: DataFrame, families: DataFrame, manifest: DataFrame) -> DataFrame:
    """Published month files of known families that the manifest does not claim, by path."""
    published = lake_months(lake_files, families, "dest")
    return (
        published.join(manifest.select("family", "period"), ["family", "period"], "left_anti")
        .select("path", "family", "period", "size")
        .orderBy("path")
    )


def _orphan_hashes(
    orphans: DataFrame, catalog_months: DataFrame, registry: DataFrame, fingerprint
) -> DataFrame:
    """Orphans with exactly one catalog resource, with the hash they can be adopted with.

    ``catalog_months`` has (family, period, resource_id, url, path, landed) for
    months claimed by one resource.  The registry digest of the landed file
    name wins; else the landed file is hashed (``fingerprint(paths)``); else
    the hash is null.
    """
    cands = orphans.select("family", "period", F.col("size").alias("__size")).join(
        catalog_months, ["family", "period"], "inner"
    )
    filename = F.expr("substring(path, length(concat('files/', family, '/')) + 1)")
    reg = registry.select("family", "filename", "digest").groupBy("family", "filename").agg(
        F.first("digest").alias("__reg")
    )
    with_reg = cands.withColumn("filename", filename).join(reg, ["family", "filename"], "left")
    misses = with_reg.where(F.col("__reg").isNull() & F.col("landed")).select("path")
    hashed = fingerprint(misses).select("path", F.col("digest").alias("__file"))
    return with_reg.join(hashed, "path", "left").withColumn(
        "__hash", F.coalesce(F.col("__reg"), F.when(F.col("landed"), F.col("__file")))
    )


def adopt_orphans(
    orphans: DataFrame, catalog_months: DataFrame, registry: DataFrame, fingerprint, recipe: str = RECIPE
) -> DataFrame:
    """Manifest rows for orphans that can be adopted without reconverting.

    The row takes the obtainable hash, the catalog URL and resource, the
    listed size, the current recipe, null counts and adopted = true.
    """
    hashed = _orphan_hashes(orphans, catalog_months, registry, fingerprint)
    return hashed.where(F.col("__hash").isNotNull()).select(
        "family",
        "period",
        F.col("__hash").alias("source_sha256"),
        F.col("url").alias("source_url"),
        "resource_id",
        F.lit(None).cast("long").alias("rows"),
        F.lit(None).cast("long").alias("columns"),
        F.col("__size").cast("long").alias("parquet_bytes"),
        F.lit(recipe).alias("conversion"),
        F.lit(True).alias("adopted"),
    )


def orphans_needing_download(
    orphans: DataFrame, catalog_months: DataFrame, registry: DataFrame, fingerprint
) -> DataFrame:
    """Orphans with a catalog entry but no obtainable hash: their source must be downloaded."""
    hashed = _orphan_hashes(orphans, catalog_months, registry, fingerprint)
    return hashed.where(F.col("__hash").isNull()).select("family", "period", "resource_id", "path")


def prune_candidates(build_index: DataFrame, manifest: DataFrame, lake_files: DataFrame, recipe: str = RECIPE) -> DataFrame:
    """Cached builds safe to delete: published from the same source and recipe, file present.

    ``size`` is the listed size of the build file.
    """
    builds = build_index.where(F.col("conversion") == F.lit(recipe)).select(
        "family", "period", F.col("source_sha256").alias("__sha")
    )
    published = manifest.where(F.col("conversion") == F.lit(recipe)).select(
        "family", "period", F.col("source_sha256").alias("__msha")
    )
    same = builds.join(published, ["family", "period"], "inner").where(F.col("__sha") == F.col("__msha"))
    files = month_files(lake_files, "build")
    return same.withColumn("path", month_path(F.col("family"), F.col("period"))).join(files, "path", "inner").select(
        "family", "period", "path", F.col("size").cast("long").alias("size")
    )


def prune_build_cache(
    build_index: DataFrame,
    manifest: DataFrame,
    lake_files: DataFrame,
    build_root: str | None = None,
    recipe: str = RECIPE,
) -> DataFrame:
    """Files and bytes that pruning frees; with ``build_root`` the listed files leave the cache.

    They are moved to ``superseded/`` below that root, where the storage's
    retention rules remove them.  The published lake and the build index stay
    as they are, so pruned months later count as not reusable.
    """
    cands = prune_candidates(build_index, manifest, lake_files, recipe)
    if build_root:
        lake = LakeFS(cands.sparkSession, build_root)
        cands = settle(cands)
        for r in cands.select("path").distinct().toLocalIterator():
            if lake.exists(r["path"]):
                lake.set_aside(r["path"])
    return cands.agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes")
    )


def previous_columns(months: DataFrame, manifest: DataFrame) -> DataFrame:
    """Backward as-of lookup of the column count of each month's family.

    For each (family, period) of ``months``: the ``columns`` of the manifest
    entry of the same family with the greatest period strictly below it among
    entries with a non-null count; null if none.  Probes and entries are
    unioned and scanned in (period, side) order, probes first, so an entry of
    the same period is never seen by its own probe.
    """
    probes = months.select("family", "period", F.lit(0).alias("__side"), F.lit(None).cast("long").alias("__cols"))
    entries = manifest.where(F.col("columns").isNotNull()).select(
        "family", "period", F.lit(1).alias("__side"), F.col("columns").cast("long").alias("__cols")
    )
    w = Window.partitionBy("family").orderBy("period", "__side").rowsBetween(Window.unboundedPreceding, -1)
    scanned = probes.unionByName(entries).withColumn("previous_columns", F.last("__cols", ignorenulls=True).over(w))
    return scanned.where(F.col("__side") == 0).select("family", "period", "previous_columns")


def column_drift(builds: DataFrame, baseline: DataFrame) -> DataFrame:
    """Builds whose column count differs from the previous month with a count.

    ``baseline`` is the manifest as it will stand with these builds merged in.
    note is 'collapse' when columns * 2 <= before, else 'changed'; equal counts
    and zero counts give no row.  A note never fails a month.
    """
    before = previous_columns(builds.select("family", "period"), baseline)
    joined = builds.select("family", "period", F.col("columns").cast("long").alias("columns")).join(
        before, ["family", "period"], "inner"
    )
    return joined.where(
        F.col("previous_columns").isNotNull()
        & (F.col("columns") > 0)
        & (F.col("columns") != F.col("previous_columns"))
    ).select(
        "family",
        "period",
        "columns",
        "previous_columns",
        F.when(F.col("columns") * 2 <= F.col("previous_columns"), "collapse").otherwise("changed").alias("note"),
    )


def assign_batches(
    files: DataFrame, max_files: int = BATCH_MAX_FILES, max_bytes: int = BATCH_MAX_BYTES
) -> DataFrame:
    """Commit batch of each month file, per family in period order.

    A batch closes right after the file with which its count reaches
    ``max_files`` or its bytes reach ``max_bytes``; the next file opens a new
    batch.  Because the totals reset, this is a fold over each family's
    months (one row per month), done with ``aggregate`` on the sorted list.
    """
    per_family = files.groupBy("family").agg(
        F.sort_array(F.collect_list(F.struct("period", "path", F.col("size").cast("long").alias("size")))).alias("fs")
    )
    init = F.struct(
        F.lit(1).alias("batch"),
        F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("bytes"),
        F.array().cast("array<int>").alias("out"),
    )

    def step(acc, x):
        n = acc["n"] + 1
        b = acc["bytes"] + x["size"]
        closes = (n >= max_files) | (b >= max_bytes)
        return F.struct(
            F.when(closes, acc["batch"] + 1).otherwise(acc["batch"]).alias("batch"),
            F.when(closes, F.lit(0).cast("long")).otherwise(n).alias("n"),
            F.when(closes, F.lit(0).cast("long")).otherwise(b).alias("bytes"),
            F.concat(acc["out"], F.array(acc["batch"])).alias("out"),
        )

    folded = per_family.select("family", "fs", F.aggregate("fs", init, step)["out"].alias("batches"))
    return folded.select("family", F.posexplode("fs").alias("i", "f"), "batches").select(
        "family",
        F.col("f.period").alias("period"),
        F.col("f.path").alias("path"),
        F.col("f.size").alias("size"),
        F.element_at("batches", F.col("i") + 1).cast("int").alias("batch"),
    )


def build_batches(lake_files: DataFrame, families: DataFrame) -> DataFrame:
    """Commit batches of the build root's month files of known families."""
    return assign_batches(lake_months(lake_files, families, "build"))


def manifest_rows(df: DataFrame) -> DataFrame:
    """Project to the manifest columns, in order."""
    return df.select(*MANIFEST_COLUMNS)
