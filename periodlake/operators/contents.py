"""What months contain: how an edition differs from another, and series over all months.

Months have different columns, so each record is an array of texts with its
month's column names kept apart, once for each month.  Columns are looked up by
position, which is worked out on the small table of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodlake.constants import PERIOD_COLUMN

MONTH = ["family", "period"]

# Local notation of amounts: digits plain or in groups of three parted by '.', then ',' and one or two digits.
AMOUNT = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?\z"


def _positions(names: Column, wanted: Column) -> Column:
    return F.transform(wanted, lambda name: (F.array_position(names, name) - 1).cast("int"))


def revisions(landed: DataFrame, published: DataFrame, landed_names: DataFrame, published_names: DataFrame) -> DataFrame:
    """Records and columns in which the landed file of a month differs from its published edition.

    ``landed`` and ``published`` have family, period and values; the tables of
    names say for each month (family, period) which column each value belongs
    to, and months missing from either aren't compared.  Records are equal if all texts of the
    shared columns are, null being equal to null.  Order plays no part and
    repeats count: same + removed is the published row count, same + added the
    landed one.
    """
    without_month = F.filter("names", lambda name: name != PERIOD_COLUMN)
    months = landed_names.select(*MONTH, "names", without_month.alias("new")).join(
        published_names.select(*MONTH, F.col("names").alias("old_names"), without_month.alias("old")), MONTH)
    shared = F.sort_array(F.array_intersect("new", "old"))
    months = months.select(
        *MONTH, _positions(F.col("names"), shared).alias("in_new"), _positions(F.col("old_names"), shared).alias("in_old"),
        F.sort_array(F.array_except("new", "old")).alias("columns_added"),
        F.sort_array(F.array_except("old", "new")).alias("columns_removed"))

    def digests(records: DataFrame, places: str, published: int) -> DataFrame:
        """A short stand-in for each record, so that whole records aren't shuffled."""
        texts = F.to_json(F.transform(places, lambda i: F.get("values", i)))
        return records.join(months.select(*MONTH, places), MONTH).select(
            *MONTH, F.unhex(F.sha2(texts, 256)).alias("record"), F.lit(published).alias("old"), F.lit(1 - published).alias("new"))

    records = digests(landed, "in_new", 0).unionByName(digests(published, "in_old", 1))
    times = records.groupBy(*MONTH, "record").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    counts = times.groupBy(*MONTH).agg(
        F.sum(F.least("old", "new")).alias("same"), F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"))
    return months.join(counts, MONTH, "left").select(
        *MONTH, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("same", "added", "removed")],
        "columns_added", "columns_removed")


def amount(text: Column) -> Column:
    """Exact value of an amount such as '1.412,00'; null for anything else, or beyond 36 digits."""
    plain = F.translate(text, ".,", "\0.").cast("string")
    return F.when(text.rlike(AMOUNT), F.replace(plain, F.lit("\0"), F.lit("")).try_cast("decimal(38, 2)"))


def totals(records: DataFrame, names: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
    """Number of records and exact sum of an amount for each month and combination of ``keys``.

    ``records`` has family, period and values, ``names`` the columns of each
    month.  Months that lack one of the columns are left out.  Keys are texts
    exactly as stored, null being a value of its own.  ``unreadable`` counts
    records whose amount isn't one; they add nothing to ``total``.
    """
    columns = [*keys, value]
    wanted = F.array(*[F.lit(c) for c in columns])
    months = names.where(F.size(F.array_intersect("names", wanted)) == len(columns)).select(
        *MONTH, _positions(F.col("names"), wanted).alias("at"))
    cells = records.join(months, MONTH).select(*MONTH, *[F.get("values", F.col("at")[i]).alias(c) for i, c in enumerate(columns)])
    worth = cells.select(*MONTH, *keys, amount(F.col(value)).alias("amount"))
    return worth.groupBy(*MONTH, *keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38, 2)").alias("total"),
        F.count_if(F.col("amount").isNull()).alias("unreadable"))
