"""Control tables: the published manifest, the local build index and the lake listing.

The manifest says what is published and from which source bytes; it is read
strictly, because a manifest silently read as empty would republish
everything.  The build index only saves work, so it is read leniently.  The
lake listing ``(root, path, size)`` lists both lake roots: ``dest`` (the
published lake) and ``build`` (the local build cache).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MANIFEST_COLUMNS = [
    "family",
    "period",
    "source_sha256",
    "source_url",
    "resource_id",
    "rows",
    "columns",
    "parquet_bytes",
    "conversion",
    "adopted",
]
BUILD_COLUMNS = MANIFEST_COLUMNS[:-1] + ["built_at"]
MANIFEST_SCHEMA = (
    "family string, period string, source_sha256 string, source_url string, resource_id string, "
    "rows bigint, columns bigint, parquet_bytes bigint, conversion string, adopted boolean"
)
BUILD_SCHEMA = (
    "family string, period string, source_sha256 string, source_url string, resource_id string, "
    "rows bigint, columns bigint, parquet_bytes bigint, conversion string, built_at string"
)

MONTH_PATH = r"^data/([^/]+)/([^/]+)\.parquet$"


def month_path(family: Column, period: Column) -> Column:
    """Stable lake path of a month: 'data/<family>/<period>.parquet'."""
    return F.concat(F.lit("data/"), family, F.lit("/"), period, F.lit(".parquet"))


def _strict_check(df: DataFrame) -> DataFrame:
    """Rows of ``df``; evaluating them fails on a null or repeated (family, period)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("family", "period"))
    bad = F.col("family").isNull() | F.col("period").isNull() | (F.col("__n") > 1)
    message = F.concat(
        F.lit("malformed manifest: null or repeated key "),
        F.coalesce(F.col("family"), F.lit("<null>")),
        F.lit("/"),
        F.coalesce(F.col("period"), F.lit("<null>")),
    )
    return (
        df.withColumn("__n", n)
        .where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
        .drop("__n")
    )


def read_manifest(entries: DataFrame) -> DataFrame:
    """The manifest, read strictly.

    Any null or repeated (family, period) fails the job when the rows are
    read.  Missing strings become '' (so they compare as different, never as
    unknown), a missing ``adopted`` is false, counts stay as they are.
    """
    out = entries.select(
        "family",
        "period",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("source_sha256", "source_url", "resource_id")],
        *[F.col(c).cast("long").alias(c) for c in ("rows", "columns", "parquet_bytes")],
        F.coalesce(F.col("conversion"), F.lit("")).alias("conversion"),
        F.coalesce(F.col("adopted"), F.lit(False)).alias("adopted"),
    )
    return _strict_check(out)


def manifest_problems(entries: DataFrame) -> DataFrame:
    """(family, period, problem) for every key that makes the manifest malformed."""
    keyed = entries.groupBy("family", "period").agg(F.count(F.lit(1)).alias("n"))
    return keyed.where(F.col("family").isNull() | F.col("period").isNull() | (F.col("n") > 1)).select(
        "family",
        "period",
        F.when(F.col("family").isNull() | F.col("period").isNull(), "null_key").otherwise("repeated_key").alias(
            "problem"
        ),
    )


def require_valid_manifest(entries: DataFrame) -> None:
    """Raise before a job starts if the manifest is malformed (one small action)."""
    bad = manifest_problems(entries).limit(1).collect()
    if bad:
        row = bad[0]
        raise ValueError(f"malformed manifest: {row['problem']} {row['family']}/{row['period']}")


def read_build_index(records: DataFrame) -> DataFrame:
    """The build index, read leniently.

    Records without a source hash are dropped; missing strings become '' and
    missing counts 0; of repeated keys the record built last (greatest
    built_at text) is kept.
    """
    usable = records.where(F.col("source_sha256").isNotNull() & (F.col("source_sha256") != ""))
    cleaned = usable.select(
        "family",
        "period",
        "source_sha256",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("source_url", "resource_id")],
        *[F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("rows", "columns", "parquet_bytes")],
        F.coalesce(F.col("conversion"), F.lit("")).alias("conversion"),
        F.coalesce(F.col("built_at"), F.lit("")).alias("built_at"),
    )
    rest = [c for c in BUILD_COLUMNS if c not in ("family", "period")]
    latest = cleaned.groupBy("family", "period").agg(
        F.max_by(F.struct(*rest), F.col("built_at")).alias("r")
    )
    return latest.select("family", "period", *[F.col(f"r.{c}").alias(c) for c in rest])


def builds_as_manifest(builds: DataFrame) -> DataFrame:
    """Build index rows as manifest rows (not adopted, build time dropped)."""
    return builds.select(*MANIFEST_COLUMNS[:-1], F.lit(False).alias("adopted"))


def list_published(lake_files: DataFrame) -> DataFrame:
    """Month files of the published lake with the family and period their path names.

    Paths are kept as written: unknown families and malformed periods stay.
    """
    dest = lake_files.where((F.col("root") == "dest") & F.col("path").rlike(MONTH_PATH))
    return dest.select(
        "path",
        F.regexp_extract("path", MONTH_PATH, 1).alias("family"),
        F.regexp_extract("path", MONTH_PATH, 2).alias("period"),
        F.col("size").cast("long").alias("size"),
    )


def partition_keys(lake_files: DataFrame, families: DataFrame) -> DataFrame:
    """Map every lake path to (family, period, key); null for other paths and unknown families."""
    known = families.select(F.col("family").alias("__known")).distinct()
    parsed = lake_files.select(
        "root",
        "path",
        F.when(F.col("path").rlike(MONTH_PATH), F.regexp_extract("path", MONTH_PATH, 1)).alias("__f"),
        F.when(F.col("path").rlike(MONTH_PATH), F.regexp_extract("path", MONTH_PATH, 2)).alias("__p"),
    )
    joined = parsed.join(known, parsed["__f"] == known["__known"], "left")
    ok = F.col("__known").isNotNull()
    return joined.select(
        "root",
        "path",
        F.when(ok, F.col("__f")).alias("family"),
        F.when(ok, F.col("__p")).alias("period"),
        F.when(ok, F.concat(F.col("__f"), F.lit("/"), F.col("__p"))).alias("key"),
    )


def lake_months(lake_files: DataFrame, families: DataFrame, root: str) -> DataFrame:
    """(path, family, period, size) of one root's month files of known families."""
    keys = partition_keys(lake_files.where(F.col("root") == root), families).where(F.col("key").isNotNull())
    sizes = lake_files.where(F.col("root") == root).select("path", F.col("size").cast("long").alias("size"))
    return keys.join(sizes, "path", "inner").select("path", "family", "period", "size")


def month_files(lake_files: DataFrame, root: str) -> DataFrame:
    """(path, size) of every file under one root, each path once (largest size on repeats)."""
    return (
        lake_files.where(F.col("root") == root)
        .groupBy("path")
        .agg(F.max(F.col("size").cast("long")).alias("size"))
    )


def manifest_entry_json(manifest: DataFrame) -> DataFrame:
    """(key, entry_json): each manifest row as its JSON document entry.

    Keys are sorted, nulls are written as null, and ``adopted`` appears only
    when true.
    """
    fields = ["columns", "conversion", "parquet_bytes", "resource_id", "rows", "source_sha256", "source_url"]
    opts = {"ignoreNullFields": "false"}
    plain = F.to_json(F.struct(*[F.col(c) for c in fields]), opts)
    adopted = F.to_json(F.struct(F.col("adopted"), *[F.col(c) for c in fields]), opts)
    return manifest.select(
        F.concat(F.col("family"), F.lit("/"), F.col("period")).alias("key"),
        F.when(F.col("adopted"), adopted).otherwise(plain).alias("entry_json"),
    )
