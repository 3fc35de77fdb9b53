"""Column expressions that read delimited text the way a CSV reader does.

A line (or a record spanning several lines) is split on its delimiter only
outside double quotes; a quoted field loses its surrounding quotes and its
doubled quotes become single.  Everything is a built-in expression, so the
work runs in the JVM on whatever partition holds the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from periodlake.constants import DELIMITERS

# While a record is split, _MASK + "1" stands for a delimiter inside quotes and
# _MASK + "0" for the character _MASK itself, so every text comes back exactly.
_MASK = "\ue000"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def outside_quotes(text: Column | str) -> Column:
    """Text with every quoted section removed (an unclosed one runs to the end)."""
    return F.regexp_replace(_c(text), r'"[^"]*("|$)', "")


def pick_delimiter(first_line: Column | str) -> Column:
    """Most frequent candidate delimiter outside quotes; ties go in candidate order."""
    bare = outside_quotes(first_line)
    counts = [F.length(bare) - F.length(F.replace(bare, F.lit(d))) for d in DELIMITERS]
    expr = F.lit(DELIMITERS[-1])
    # Build the CASE from the last candidate backwards so earlier ones win ties.
    for i in range(len(DELIMITERS) - 2, -1, -1):
        beats_rest = None
        for j in range(i + 1, len(DELIMITERS)):
            cond = counts[i] >= counts[j]
            beats_rest = cond if beats_rest is None else (beats_rest & cond)
        expr = F.when(beats_rest, F.lit(DELIMITERS[i])).otherwise(expr)
    return expr


def split_fields(text: Column | str, delimiter: Column | str) -> Column:
    """Raw fields of a record: split on the delimiter outside double quotes.

    Fields keep their quotes; see :func:`unquote`.
    """
    t = _c(text)
    d = _c(delimiter)
    masked = F.array_join(
        F.transform(
            F.split(F.replace(t, F.lit(_MASK), F.lit(_MASK + "0")), '"', -1),
            lambda s, i: F.when(i % 2 == 1, F.replace(s, d, F.lit(_MASK + "1"))).otherwise(s),
        ),
        '"',
    )
    parts = F.split(masked, F.concat(F.lit("\\"), d), -1)
    return F.transform(parts, lambda f: F.replace(F.replace(f, F.lit(_MASK + "1"), d), F.lit(_MASK + "0"), F.lit(_MASK)))


def unquote(field: Column) -> Column:
    """Strip the surrounding quotes of a quoted field and undouble its quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def unquoted_fields(text: Column | str, delimiter: Column | str) -> Column:
    return F.transform(split_fields(text, delimiter), unquote)


def cells_of(text: Column | str, delimiter: Column | str, width: Column | str) -> Column:
    """Exactly `width` cells: unquoted fields, empty ones null, missing ones null.

    A record without quotes, as most are, is split as it stands, with enough
    delimiters added for the fields it lacks.
    """
    t, d, w = _c(text), _c(delimiter), _c(width)
    plain = F.split(F.concat(t, F.repeat(d, w)), F.concat(F.lit("\\"), d), w + 1)
    raw = split_fields(t, d)
    kept = F.transform(F.slice(raw, 1, w), lambda f: F.nullif(unquote(f), F.lit("")))
    pad = F.array_repeat(F.lit(None).cast("string"), F.greatest(w - F.size(kept), F.lit(0)))
    return F.when(F.contains(t, F.lit('"')), F.concat(kept, pad)).otherwise(
        F.transform(F.slice(plain, 1, w), lambda f: F.nullif(f, F.lit(""))))


def column_names(header: Column | str) -> Column:
    """Consumer names of header fields.

    An empty name becomes 'Unnamed: <position>'; a name already seen k times
    earlier in the header gets '.k' appended, so 'a;a;' gives a, a.1, Unnamed: 2.
    """
    h = _c(header)
    return F.transform(
        h,
        lambda raw, i: F.when(raw == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(
            F.when(
                F.size(F.filter(F.slice(h, F.lit(1), i), lambda x: x == raw)) > 0,
                F.concat(
                    raw,
                    F.lit("."),
                    F.size(F.filter(F.slice(h, F.lit(1), i), lambda x: x == raw)).cast("string"),
                ),
            ).otherwise(raw)
        ),
    )
