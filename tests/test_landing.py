"""Landing scans against the plain-Python reading of the same bytes."""

import hashlib
import io
import zipfile

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from periodlake.plans import views
from periodlake.plans.deployment import Deployment
from periodlake.sources import landing as sources_landing
from periodlake.sources import containers, text
from tests import brute
from tests.conftest import data_dir
from tests.landing import write_landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    folder = data_dir(request.param)
    files = pd.read_parquet(f"{folder}/source_files.parquet")
    lines = pd.read_parquet(f"{folder}/source_lines.parquet")
    return folder, brute.file_bytes(files, lines)


def test_fingerprints_match_hashlib(spark, landed):
    folder, blobs = landed
    got = {r["path"]: r for r in views.fingerprint_sources(spark, folder).collect()}
    assert set(got) == set(blobs)
    for path, data in blobs.items():
        assert got[path]["digest"] == brute.sha(data), path
        assert got[path]["bytes"] == len(data)


def test_encodings_and_formats(spark, landed):
    folder, blobs = landed
    enc = {r["path"]: r for r in views.resolve_encodings(spark, folder).collect()}
    for path, data in blobs.items():
        kind = brute.sniff(data)
        if kind in ("CSV", "EMPTY"):
            assert enc[path]["encoding"] == brute.encoding(data), path
            assert enc[path]["has_bom"] == data.startswith(b"\xef\xbb\xbf")
        else:
            assert path not in enc


def test_dialects_and_lossless(spark, landed):
    folder, blobs = landed
    heads = {r["path"]: r for r in views.detect_dialects(spark, folder).collect()}
    verdicts = {r["path"]: r for r in views.check_lossless(spark, folder).collect()}
    expected = {p: brute.dialect(b) for p, b in blobs.items() if brute.sniff(b) == "CSV"}
    assert set(heads) == set(expected)
    for path, info in expected.items():
        h = heads[path]
        assert (h["delimiter"], h["header_line"], list(h["header"])) == (
            info["delimiter"], info["header_line"], info["header"]), path
        want = brute.lossless(info)
        v = verdicts[path]
        assert (v["records"], v["max_fields"], v["lossless"], v["reason"]) == (
            want["records"], want["max_fields"], want["lossless"], want["reason"]), path


def test_text_cells_exact(spark, landed):
    folder, blobs = landed
    got = {}
    for r in views.read_text_csv(spark, folder).collect():
        got.setdefault(r["path"], {})[r["record_no"]] = list(r["cells"])
    for path, data in blobs.items():
        if brute.sniff(data) != "CSV":
            continue
        info = brute.dialect(data)
        if not brute.lossless(info)["lossless"]:
            assert path not in got
            continue
        want = brute.cells(info)
        have = got.get(path, {})
        assert [have[i] for i in sorted(have)] == want, path
        assert sorted(have) == list(range(1, len(want) + 1))


def test_header_names(spark, landed):
    folder, blobs = landed
    rows = views.header_names(spark, folder).collect()
    by_path = {}
    for r in rows:
        by_path.setdefault(r["path"], []).append((r["position"], r["raw"], r["name"]))
    for path, fields in by_path.items():
        fields.sort()
        raws = [f[1] for f in fields]
        assert [f[2] for f in fields] == brute.column_names(raws)


def test_restricted_landing_judges_files_as_the_whole_landing(spark):
    from periodlake.plans.deployment import Deployment, file_verdicts

    d = Deployment(spark, data_dir("sf0.001"))
    full = {r["path"]: r.asDict() for r in file_verdicts(d).collect()}
    chosen = sorted(full)[::3]
    paths = spark.createDataFrame([(p,) for p in chosen], "path string")
    part = {r["path"]: r.asDict() for r in file_verdicts(d.restricted_to(paths)).collect()}
    assert set(part) == set(chosen)
    for p in chosen:
        assert part[p] == full[p], p


def test_quotes_that_are_never_closed(spark, scratch):
    """Made-up files in which a stray quote swallows lines, cut into blocks of four lines."""
    tail = b"".join(b"%d;x;y\n" % n for n in range(30))
    sources = {
        "swallows all": b'a;b;c\n1;"2;3\n' + tail,
        "closed late": b'a;b;c\n1;"2;3\n' + tail + b'4";5;6\n7;8;9\n',
        "too wide before": b'a;b;c\n1;2;3;4;"5\n' + tail,
        "too wide after": b'a;b;c\n1;"2;3\n\n' + tail + b'";5;6;7\n',
        "last line": b'a;b;c\n' + tail + b'1;"',
        "two in a row": b'a;b\n"";""\n"x""y\n;";1\n',
    }
    folder = write_landing(scratch, {(name.replace(" ", "_"), "2024-01"): content for name, content in sources.items()})
    landing = Deployment(spark, folder).landing
    lines = text.record_lines(landing.text_pieces, landing.text_encodings, landing.heads, block_rows=4)
    verdicts = {r["path"]: r for r in text.lossless_verdicts(lines, landing.heads).collect()}
    records = {}
    for r in text.record_texts(lines).orderBy("path", "record_no").collect():
        records.setdefault(r["path"], []).append(r["text"])
    for path, content in brute.file_bytes(*(pd.read_parquet(f"{folder}/source_{t}.parquet") for t in ("files", "lines"))).items():
        info = brute.dialect(content)
        v, want = verdicts[path], brute.lossless(info)
        assert (v["records"], v["max_fields"], v["lossless"], v["reason"]) == (
            want["records"], want["max_fields"], want["lossless"], want["reason"]), path
        assert records[path] == brute.records(info)
    assert {v["lossless"] for v in verdicts.values()} == {True, False}


def test_verdicts_read_lines_that_are_split_once(spark, scratch):
    """Judging files takes what was counted when their lines were split, and doesn't read the sources again."""
    folder = write_landing(scratch, {("f", "2024-01"): b'a;b\n1;"x;y"\n2;"p\nq;r"\n'})
    landing = Deployment(spark, folder).landing
    lines = text.record_lines(landing.text_pieces, landing.text_encodings, landing.heads)
    verdicts = text.lossless_verdicts(lines, landing.heads)
    assert "content" not in verdicts._jdf.queryExecution().optimizedPlan().toString()
    assert [(r["records"], r["max_fields"], r["lossless"]) for r in verdicts.collect()] == [(2, 2, True)]


def test_long_files_are_hashed_from_a_few_chunks(spark, monkeypatch):
    """Many tasks pack a file's pieces; the one that hashes them orders a chunk for each block of lines."""
    monkeypatch.setattr(sources_landing, "CHUNK_LINES", 100)
    pieces = [(n, b"%d;x\n" % n) for n in range(1000)]
    rows = spark.createDataFrame([("p", n, c) for n, c in reversed(pieces)], "path string, line_no long, content binary")
    got = sources_landing.digest_pieces(rows)
    assert got.collect() == [("p", "sha256:" + hashlib.sha256(b"".join(c for _, c in pieces)).hexdigest(), sum(len(c) for _, c in pieces), 1000)]
    batch = pa.RecordBatch.from_pydict({"path": ["p"] * 1000, "block": [n // 100 for n, _ in pieces], "content": [c for _, c in pieces]})
    assert sum(b.num_rows for b in sources_landing._pack(iter([batch]))) == 10


def test_lines_taken_together_are_those_taken_one_by_one(monkeypatch):
    """Made-up pieces of two files: plain ones, empty ones, an open quote and a last line without an end."""
    plain = [b"h;k\n", b"a;b\r\n", b"\n", "é;;\n".encode(), b"c;d\n"]
    quoted = [b"h;k\n", b'"x;\n', b"y;z\n", b'w";1\n', b"2;3"]
    batch = pa.table({
        "path": ["p"] * 5 + ["q"] * 5, "block": [0] * 10, "line_no": [*range(5)] * 2, "content": pa.array(plain + quoted, pa.binary()),
        "encoding": ["utf-8-sig"] * 10, "bom_at": pa.nulls(10, pa.int64()), "h_line_no": [0] * 10, "h_sub": [0] * 10, "delimiter": [";"] * 10,
    }).to_batches()[0]
    cuts = [batch.slice(0, 2), batch.slice(2, 5), batch.slice(7, 1), batch.slice(8)]
    together = pa.Table.from_batches(text._split_lines(iter(cuts)))
    monkeypatch.setattr(text, "_plain_lines", lambda *_: None)
    assert together.to_pylist() == pa.Table.from_batches(text._split_lines(iter(cuts))).to_pylist()
    assert together["text"].to_pylist()[:4] == ["a;b", "", "é;;", "c;d"]


def test_a_container_is_unpacked_once(monkeypatch):
    packed, calls, unpack = io.BytesIO(), [], containers._member_lines
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("a.csv", "x;y\n1;2\n")
    monkeypatch.setattr(containers, "_member_lines", lambda *a: calls.append(a) or unpack(*a))
    rows = list(containers._open_container("p", packed.getvalue()))
    assert [r["content"] for r in rows] == [None, b"x;y\n", b"1;2\n"]
    assert len(calls) == 1


def test_more_pieces_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sources_landing, "TASK_PIECES", 4)
    monkeypatch.setattr(sources_landing, "CHUNK_LINES", 2)
    lines = [b"%d\n" % n for n in range(200)]
    pieces = spark.createDataFrame([("p", n, line) for n, line in enumerate(lines)], "path string, line_no long, content binary")
    blocks = pieces.withColumn("block", F.floor(F.col("line_no") / 2))
    assert sources_landing.sorted_blocks(blocks).rdd.getNumPartitions() == 50
    assert [r["digest"] for r in sources_landing.digest_pieces(pieces).collect()] == [brute.sha(b"".join(lines))]
