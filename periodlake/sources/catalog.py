"""The portal's resource listing, turned into one row per catalog month.

The listing arrives as scraped: repeated rows, periods in several spellings,
some only in the resource name.  These operators normalise it and say where
each resource's landed file must be.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlake.functions.periods import normalize_period, period_from_name

CATALOG_COLUMNS = ["family", "period", "url", "resource_id", "resource_name", "format", "title"]


def normalize_periods(catalog_entries: DataFrame, column: str = "period", strict: bool = False) -> DataFrame:
    """Each distinct raw period text with its 'yyyy-MM' form (null when not a month).

    With ``strict`` a text that is not a month fails the job when it is read.
    """
    raw = catalog_entries.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    period = normalize_period("raw")
    if strict:
        period = F.when(
            period.isNull(),
            F.raise_error(F.concat(F.lit("not a month: '"), F.col("raw"), F.lit("'"))),
        ).otherwise(period)
    return raw.select("raw", period.alias("period"))


def periods_from_names(catalog_entries: DataFrame) -> DataFrame:
    """Each distinct resource name with the month it names, or null."""
    names = catalog_entries.select("resource_name").distinct()
    return names.select("resource_name", period_from_name("resource_name").alias("period"))


def scan_catalog(catalog_entries: DataFrame, families: DataFrame) -> DataFrame:
    """One row per distinct listing row of a known family, with a normalised month.

    The listed period wins when it is a month; else the month comes from the
    resource name; rows with neither are dropped.  Unknown families are dropped
    (exact, case-sensitive match) and each row gets its family's title.
    """
    entries = catalog_entries.distinct()
    known = families.select("family", "title")
    period = F.coalesce(normalize_period("period"), period_from_name("resource_name"))
    return (
        entries.join(known, "family", "inner")
        .select(
            "family",
            period.alias("period"),
            "url",
            "resource_id",
            "resource_name",
            "format",
            "title",
        )
        .where(F.col("period").isNotNull())
    )


def _in_list(col: str, values: Iterable[str] | DataFrame | None) -> Column | None:
    if values is None or isinstance(values, DataFrame):
        return None
    return F.col(col).isin(list(values))


def select_scope(
    catalog: DataFrame,
    families: Iterable[str] | DataFrame | None = None,
    periods: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Keep the requested families and periods; ``None`` keeps everything.

    A request may be a Python list (small, becomes an IN list) or a one-column
    DataFrame (any size, becomes a semi join).
    """
    out = catalog
    for col, req in (("family", families), ("period", periods)):
        if req is None:
            continue
        if isinstance(req, DataFrame):
            out = out.join(req.select(F.col(req.columns[0]).alias(col)), col, "left_semi")
        else:
            out = out.where(_in_list(col, req))
    return out


def landed_path(family: Column, resource_id: Column, resource_name: Column, url: Column) -> Column:
    """'files/<family>/<resource_id>__<name with / as _><URL extension>'."""
    ext = F.regexp_extract(url, r"(\.[^./]*)$", 1)
    return F.concat(
        F.lit("files/"),
        family,
        F.lit("/"),
        resource_id,
        F.lit("__"),
        F.replace(resource_name, F.lit("/"), F.lit("_")),
        ext,
    )


def locate_sources(catalog: DataFrame, source_files: DataFrame) -> DataFrame:
    """Where each catalog resource's file must be, and whether it has landed.

    No bytes are read: the expected path is compared, byte for byte, with the
    landing listing.  An empty file counts as landed.
    """
    located = catalog.select(
        "family",
        "period",
        "resource_id",
        landed_path(F.col("family"), F.col("resource_id"), F.col("resource_name"), F.col("url")).alias("path"),
    )
    present = source_files.select("path").distinct().withColumn("__landed", F.lit(True))
    return located.join(present, "path", "left").select(
        "family",
        "period",
        "resource_id",
        "path",
        F.coalesce(F.col("__landed"), F.lit(False)).alias("landed"),
    )


def catalog_months(catalog: DataFrame) -> DataFrame:
    """(family, period, resources) for every catalog month."""
    return catalog.groupBy("family", "period").agg(F.countDistinct("resource_id").alias("resources"))


def single_resource_months(catalog: DataFrame, source_files: DataFrame) -> DataFrame:
    """Catalog months claimed by exactly one resource, with that resource's landing.

    Columns: family, period, resource_id, url, path, landed.  Months claimed by
    several resources are left out; they are reported by period collisions.
    """
    located = locate_sources(catalog, source_files)
    urls = catalog.select("resource_id", "url").distinct()
    months = catalog_months(catalog).where(F.col("resources") == 1).select("family", "period")
    return (
        located.join(months, ["family", "period"], "left_semi")
        .join(urls, "resource_id", "inner")
        .select("family", "period", "resource_id", "url", "path", "landed")
    )
