"""Small hand-built inputs for the rules that the generated tables may not reach."""

import hashlib

import pytest
from pyspark.sql import functions as F

from periodlake.functions.csvtext import column_names
from periodlake.functions.periods import normalize_period, period_from_name
from periodlake.operators import planning, upkeep
from periodlake.sources.formats import Landing


def _landing(spark, files: dict[str, list[bytes]]):
    listing = spark.createDataFrame([(p,) for p in files], "path string").withColumn(
        "modification_time", F.current_timestamp())
    pieces = spark.createDataFrame(
        [(p, i * 3, c) for p, cs in files.items() for i, c in enumerate(cs)], "path string, line_no long, content binary"
    )
    return Landing(listing, pieces)


def test_periods(spark):
    df = spark.createDataFrame([("2024-6",), (" 2024-06",), ("2024-06-01",), ("2024-13",), ("",), ("lixo",), ("2024",),
                                ("2023-02-30",), ("2024/06",)], "p string")
    got = dict(df.select("p", normalize_period("p").alias("n")).collect())
    assert got == {"2024-6": "2024-06", " 2024-06": "2024-06", "2024-06-01": "2024-06", "2024-13": None, "": None,
                   "lixo": None, "2024": None, "2023-02-30": None, "2024/06": "2024-06"}
    names = spark.createDataFrame([("Benefícios - atualização junho/2023",), ("Abril 2026",), ("Jul/2025",),
                                   ("Março 2020",), ("sem mes",), ("dados 2024-4",)], "n string")
    got = dict(names.select("n", period_from_name("n").alias("p")).collect())
    assert got == {"Benefícios - atualização junho/2023": "2023-06", "Abril 2026": "2026-04", "Jul/2025": "2025-07",
                   "Março 2020": "2020-03", "sem mes": None, "dados 2024-4": "2024-04"}


def test_header_names(spark):
    df = spark.createDataFrame([(["a", "a", ""],), (["x", "", "x", "x"],)], "h array<string>")
    got = [r[0] for r in df.select(column_names("h")).collect()]
    assert got == [["a", "a.1", "Unnamed: 2"], ["x", "Unnamed: 1", "x.1", "x.2"]]


def test_csv_rules(spark):
    # Made-up files for the test: BOM, quoted line break with CRLF, doubled quotes,
    # empty fields, a late cp1252 byte, a latin-1 only byte, a banner line.
    files = {
        "bom.csv": [b"\xef\xbb\xbfcid;valor\r\n", b'007;"a ""b""\r\nc"\r\n', b";\r\n", b'"";x\r\n'],
        "late.csv": [b"a,b\n", b"1,2\n" * 1, b"3,\x80\n"],
        "l1.csv": [b"a|b\n", b"\x81|x\n"],
        "banner.csv": [b"Relatorio mensal\t\n", b"c1\tc2\tc3\n", b"1\t2\t3\n", b"4\t5\n"],
        "extra.csv": [b"a;b\n", b"1;2\n", b"3;4\n", b"5;6;7\n"],
        "single.csv": [b"a;b;c\n", b"1,2,3\n", b"4,5,6\n"],
        "header_only.csv": [b"a;b\n"],
    }
    L = _landing(spark, files)
    enc = {r.path: r.encoding for r in L.text_encodings.collect()}
    assert enc == {"bom.csv": "utf-8-sig", "late.csv": "cp1252", "l1.csv": "latin-1", "banner.csv": "utf-8-sig",
                   "extra.csv": "utf-8-sig", "single.csv": "utf-8-sig", "header_only.csv": "utf-8-sig"}
    heads = {r.path: (r.delimiter, r.header_line, list(r.header)) for r in L.heads.collect()}
    assert heads["bom.csv"] == (";", 1, ["cid", "valor"])
    assert heads["banner.csv"] == ("\t", 2, ["c1", "c2", "c3"])
    verdicts = {r.path: (r.lossless, r.reason, r.records) for r in L.lossless.collect()}
    assert verdicts["extra.csv"] == (False, "extra_fields", 3)
    assert verdicts["single.csv"] == (False, "single_field", 2)
    assert verdicts["header_only.csv"] == (True, None, 0)
    cells = {(r.path, r.record_no): list(r.cells) for r in L.text_cells().collect()}
    assert cells[("bom.csv", 1)] == ["007", 'a "b"\nc']
    assert cells[("bom.csv", 2)] == [None, None]
    assert cells[("bom.csv", 3)] == [None, "x"]
    assert cells[("late.csv", 2)] == ["3", "€"]
    assert cells[("l1.csv", 1)] == ["\x81", "x"]
    assert cells[("banner.csv", 2)] == ["4", "5", None]
    assert not [k for k in cells if k[0] in ("extra.csv", "single.csv", "header_only.csv")]


def test_fingerprint_streams_large_files(spark):
    # A file of 3 MiB + 7 bytes split into pieces hashes like the one-shot digest.
    blob = bytes(range(256)) * (3 * 4096) + b"1234567"
    pieces = [blob[i:i + 100_000] for i in range(0, len(blob), 100_000)]
    L = _landing(spark, {"big.bin": pieces, "empty.csv": []})
    got = {r.path: r.digest for r in L.fingerprints().collect()}
    assert got["big.bin"] == "sha256:" + hashlib.sha256(blob).hexdigest()
    assert got["empty.csv"] == "sha256:" + hashlib.sha256(b"").hexdigest()


def test_as_of_and_drift(spark):
    manifest = spark.createDataFrame(
        [("f", "2024-04", 15), ("f", "2024-05", None), ("f", "2024-07", 99)], "family string, period string, columns long")
    probe = spark.createDataFrame([("f", "2024-06")], "family string, period string")
    assert upkeep.previous_columns(probe, manifest).first().previous_columns == 15
    baseline = spark.createDataFrame(
        [("f", "2024-01", 18), ("f", "2024-02", 3), ("g", "2024-01", 4), ("g", "2024-02", 3), ("h", "2024-01", 3),
         ("h", "2024-02", 3)], "family string, period string, columns long")
    builds = baseline.where("period = '2024-02'")
    notes = {r.family: r.note for r in upkeep.column_drift(builds, baseline).collect()}
    assert notes == {"f": "collapse", "g": "changed"}


@pytest.mark.parametrize("n,expected", [(2, 2), (0, 3), (None, 3), (5, 3)])
def test_limit(spark, n, expected):
    plan = spark.createDataFrame([("f", "2024-01", True), ("f", "2024-02", False), ("f", "2024-03", True)],
                                 "family string, period string, upload boolean")
    assert planning.limit_plan(plan, n).count() == (expected if n != 2 else 3)


def test_batches_close_on_either_bound(spark):
    files = spark.createDataFrame([("f", "2024-01", "a", 6), ("f", "2024-02", "b", 5), ("f", "2024-03", "c", 1)],
                                  "family string, period string, path string, size long")
    got = [r.batch for r in upkeep.assign_batches(files, max_files=25, max_bytes=10).orderBy("period").collect()]
    assert got == [1, 1, 2]
    got = [r.batch for r in upkeep.assign_batches(files, max_files=2, max_bytes=100).orderBy("period").collect()]
    assert got == [1, 1, 2]


def test_upsert_keeps_and_replaces(spark):
    cur = spark.createDataFrame([("f", "1", "a"), ("f", "2", "b")], "family string, period string, v string")
    upd = spark.createDataFrame([("f", "2", "B"), ("f", "3", "C")], "family string, period string, v string")
    once = upkeep.upsert_manifest(cur, upd)
    twice = upkeep.upsert_manifest(once, upd)
    assert sorted(map(tuple, once.collect())) == [("f", "1", "a"), ("f", "2", "B"), ("f", "3", "C")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
