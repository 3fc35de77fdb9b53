"""Column expressions for month texts ('YYYY-MM').

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from periodlake.constants import MONTH_ABBREVIATIONS, MONTH_NAMES

_YM = r"^(\d{4})[-/](\d{1,2})$"
_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"

# Accented letters folded to plain ones before month names are matched.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def _ym(year: Column, month: Column) -> Column:
    """'yyyy-MM' from a year text and a month number text, null if out of range."""
    m = month.cast("int")
    return F.when(m.between(1, 12), F.concat(year, F.lit("-"), F.lpad(m.cast("string"), 2, "0")))


def normalize_period(col: Column | str) -> Column:
    """Month text to 'yyyy-MM', or null when it is not a month.

    Accepted after trimming: yyyy-M, yyyy-MM, yyyy/M, yyyy/MM and yyyy-M-d with
    a valid calendar day.  '2024-6', ' 2024-06' and '2024-06-01' all give
    '2024-06'; '2024-13', '', 'lixo' and a bare year give null.
    """
    c = F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")
    ym = _ym(F.regexp_extract(c, _YM, 1), F.regexp_extract(c, _YM, 2))
    y, mo, d = (F.regexp_extract(c, _YMD, i) for i in (1, 2, 3))
    iso = F.concat_ws("-", y, F.lpad(mo, 2, "0"), F.lpad(d, 2, "0"))
    day_ok = F.try_to_date(iso, "yyyy-MM-dd").isNotNull()
    ymd = F.when(day_ok, _ym(y, mo))
    return (
        F.when(c.rlike(_YM), ym)
        .when(c.rlike(_YMD), ymd)
    )


def fold_name(col: Column | str) -> Column:
    """Lower-case a resource name and strip its accents (composed or decomposed)."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.regexp_replace(F.translate(c, _ACCENTED, _PLAIN), r"\p{M}+", "")


def _month_map() -> Column:
    pairs = []
    for i, (name, abbr) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1):
        num = F.lit(f"{i:02d}")
        pairs += [F.lit(name), num, F.lit(abbr), num]
    return F.create_map(*pairs)


def period_from_name(col: Column | str) -> Column:
    """Month named in a Portuguese resource name, as 'yyyy-MM', else null.

    First a whole-word month name or its three-letter form followed by a space,
    '/' or '-' and a four-digit year ('junho/2023', 'Abril 2026', 'Jul/2025');
    failing that, the first whole token yyyy-M or yyyy-MM with a valid month.
    """
    name = fold_name(col)
    tokens = "|".join(MONTH_NAMES + MONTH_ABBREVIATIONS)
    named = rf"(?<![\p{{L}}\p{{N}}_])({tokens})[ /-](\d{{4}})(?![\p{{N}}])"
    token = F.regexp_extract(name, named, 1)
    year = F.regexp_extract(name, named, 2)
    by_name = F.when(token != "", F.concat(year, F.lit("-"), F.element_at(_month_map(), token)))
    numeric = F.regexp_extract_all(
        name, F.lit(r"(?<![\p{L}\p{N}_/-])(\d{4}-\d{1,2})(?![\p{L}\p{N}_/-])"), 1
    )
    valid = F.filter(numeric, lambda t: F.split(t, "-")[1].cast("int").between(1, 12))
    first = F.try_element_at(valid, F.lit(1))
    by_number = _ym(F.split(first, "-")[0], F.split(first, "-")[1])
    return F.coalesce(by_name, by_number)
