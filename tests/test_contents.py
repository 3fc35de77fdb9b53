"""Contents of months: revisions and exact totals against plain loops, and sources that months share."""

import io
import re
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from periodlake.operators import contents
from periodlake.plans import jobs, views
from periodlake.plans.deployment import Deployment
from tests.conftest import data_dir
from tests.landing import write_landing


def landed(spark, folder):
    """Column names and records of each convertible month."""
    records, names = jobs.landed_months(Deployment(spark, folder))
    out = {(r["family"], r["period"]): (list(r["names"]), []) for r in names.collect()}
    for r in records.collect():
        out[r["family"], r["period"]][1].append(list(r["values"]))
    return out


def test_totals_equal_a_plain_sum(spark):
    expected = {}
    for (family, period), (names, rows) in landed(spark, data_dir("sf0.01")).items():
        if {"uf", "cod_especie", "vl_beneficio"} <= set(names):
            uf, kind, value = (names.index(c) for c in ("uf", "cod_especie", "vl_beneficio"))
            for row in rows:
                total = expected.setdefault((family, period, row[uf], row[kind]), [0, Decimal(0), 0])
                total[0] += 1
                if re.fullmatch(r"-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,2})?", row[value] or "", re.ASCII):
                    total[1] += Decimal(row[value].replace(".", "").replace(",", "."))
                else:
                    total[2] += 1
    got = {tuple(r)[:4]: list(r)[4:] for r in jobs.benefit_totals(spark, data_dir("sf0.01")).collect()}
    assert expected and got == expected


def test_amounts(spark):
    texts = {"1.412,00": "1412.00", "900,5": "900.50", "-1.000": "-1000.00", "12": "12.00", "1.41,00": None, "1,234": None, "": None,
             "1412.00": None, "12\n": None, " 12": None, "1.0000": None, "0012,3": "12.30", "9" * 30 + ",99": "9" * 30 + ".99", ",5": None, "٣": None}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select("text", contents.amount(F.col("text")).alias("n"))
    assert {r["text"]: None if r["n"] is None else str(r["n"]) for r in rows.collect()} == {**texts, None: None}


def test_shared_sources(spark, scratch):
    """Months that share a link, the bytes, both or neither; empty files are no finding."""
    sources = {("a", "2024-01"): b"x\n1\n", ("a", "2024-02"): b"x\n1\n", ("b", "2024-01"): b"x\n2\n", ("b", "2024-02"): b"", ("b", "2024-03"): b"",
               ("c", "2024-01"): None}
    urls = {("b", "2024-01"): "http://x/same.csv", ("c", "2024-01"): "http://x/same.csv"}
    got = {r["kind"]: (r["months"], r["families"]) for r in views.shared_sources(spark, write_landing(scratch, sources, urls)).collect()}
    assert got == {"url": (["b/2024-01", "c/2024-01"], 2), "bytes": (["a/2024-01", "a/2024-02"], 1)}


def test_throughput_covers_every_month(spark, scratch):
    sources = {("a", f"2024-0{n}"): b"x;y\n" + b"1;2\n" * 10 ** (n - 1) for n in (1, 2, 3)}
    rows = jobs.conversion_throughput(spark, write_landing(scratch, sources)).collect()
    assert sorted((r["size_class"], r["months"], r["rows"], r["source_bytes"]) for r in rows) == [(1, 1, 1, 8), (2, 1, 10, 44), (3, 1, 100, 404)]
    assert all(r["seconds"] > 0 and r["rows_per_second"] > 0 and r["bytes_per_second"] > 0 for r in rows)
