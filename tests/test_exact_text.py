"""Text comes back exactly, and damaged containers fail alone."""

import io
import zipfile

from pyspark.sql import functions as F

from periodlake.functions.csvtext import unquoted_fields
from periodlake.sources.containers import scan_containers
from periodlake.sources.landing import text_lines


def test_private_use_characters_survive_splitting(spark):
    odd = "\ue000"
    for d in [";", ",", "\t", "|"]:
        text = f'a{odd}b{d}"x{d}1{odd}0{d}y"{d}{odd}1{d}'
        row = spark.createDataFrame([(text, d)], "t string, d string").select(unquoted_fields("t", "d").alias("f")).first()
        assert row["f"] == [f"a{odd}b", f"x{d}1{odd}0{d}y", f"{odd}1", ""]


def test_lines_lose_one_terminator(spark):
    pieces = spark.createDataFrame([("p", 0, b"\xef\xbb\xbfa\r\r\n"), ("p", 1, b"b\r\n"), ("p", 2, b"c\r")], "path string, line_no long, content binary")
    encodings = spark.createDataFrame([("p", "utf-8-sig", True, 0)], "path string, encoding string, has_bom boolean, first_line_no long")
    assert [r["text"] for r in text_lines(pieces, encodings).orderBy("line_no").collect()] == ["a\r", "b", "c\r"]


def test_damaged_containers_fail_alone(spark):
    def packed(name, text):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            z.writestr(name, text)
        return out.getvalue()

    good = packed("m.csv", "a;b\n1;2\n")
    # Deliberately corrupted for the test: one changed byte breaks the checksum, and a workbook is not XML.
    files = [("good", good), ("bad", good.replace(b"1;2", b"1;3")), ("book", packed("xl/workbook.xml", "no XML")), ("cut", good[:30])]
    pieces = spark.createDataFrame([(p, 0, c) for p, c in files], "path string, line_no long, content binary")
    rows = scan_containers(pieces).select("path", "kind", "readable", F.col("content").cast("string").alias("text")).collect()
    assert {r["path"]: r["readable"] for r in rows if r["kind"] == "listing"} == {"good": True, "bad": False, "book": False, "cut": False}
    assert [(r["path"], r["text"]) for r in rows if r["kind"] != "listing"] == [("good", "a;b\n"), ("good", "1;2\n")]
