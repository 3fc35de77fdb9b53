"""Jobs on lakes that exist only as files: listing, documents, pushes, repairs."""

import hashlib
import io
import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from periodlake.plans.deployment import build_stats
from periodlake.sources import lake as lk
from periodlake.sources import ledger
from periodlake.sources.files import LakeFS, list_lake, open_root, restore_objects
from tests.conftest import data_dir

FOLDER = "sf0.01"


def objects():
    table = pq.read_table(f"{data_dir(FOLDER)}/lake_objects.parquet")
    return {(r["root"], r["path"]): r["content"] for r in table.to_pylist()}


def files_below(root):
    base, out = open_root(root)[1], {}
    for folder, _, names in os.walk(base):
        for name in names:
            full = os.path.join(folder, name)
            with open(full, "rb") as f:
                out[os.path.relpath(full, base)] = hashlib.sha256(f.read()).hexdigest()
    return out


def document(entries, version=1):
    return json.dumps({"entries": entries, "schema_version": version}).encode()


def entry(**fields):
    """A made-up manifest entry."""
    return {"source_sha256": "sha256:00", "source_url": "u", "resource_id": "r", "rows": 1, "columns": 2,
            "parquet_bytes": 3, "conversion": "c", **fields}


# --- files -----------------------------------------------------------------------

def test_listing_equals_the_archive(spark, scratch):
    restore_objects(spark.read.parquet(f"{data_dir(FOLDER)}/lake_objects.parquet"), scratch)
    got = list_lake(spark, {"dest": f"file:{scratch}/dest", "build": f"{scratch}/build", "none": f"{scratch}/none"})
    assert {(r["root"], r["path"]): r["size"] for r in got.collect()} == {k: len(v) for k, v in objects().items()}


def test_listing_of_odd_names(spark, scratch):
    """Accents stay as written, checksum files go, and a month kept as a folder is one row."""
    accents = "data/benefícios/não normalizado ã.txt"
    made = {accents: 3, "data/f/2024-01.parquet/part-0.parquet": 5, "data/f/2024-01.parquet/part-1.parquet": 6,
            "data/f/2024-01.parquet/_SUCCESS": 0, "data/f/2024-01.parquet/.part-0.parquet.crc": 9, "a/b/c": 1, "a/b/.c.crc": 8,
            ".gone.crc": 2, "data/f/2024-02.parquet.part00": 4}
    for name, size in made.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(b"x" * size)
    got = {r["path"]: r["size"] for r in list_lake(spark, {"dest": scratch}).collect()}
    assert got == {accents: 3, "data/f/2024-01.parquet": 11, "a/b/c": 1, ".gone.crc": 2, "data/f/2024-02.parquet.part00": 4}


def test_roots_in_every_form():
    assert open_root("file:/a/b")[1] == open_root("file:///a/b/")[1] == open_root("/a/b")[1] == "/a/b"


# --- documents ---------------------------------------------------------------------

@pytest.mark.parametrize("content", [
    b'{"entries": {', b"\xff\xfe", b"[]", b"{}", document([]), document({}, 2), document({}, True), document({"f/2024-01": 5}),
    document({"no-slash": {}}), document({"f/2024-01": {"rows": "many"}}), document({"f/2024-01": {"source_sha256": 7}}),
    b'{"entries": {"f/1": {}, "f/1": {}}, "schema_version": 1}'])
def test_damaged_documents_are_refused(content):
    with pytest.raises(ledger.MalformedDocument):
        ledger._manifest_rows(content)
    assert ledger._build_rows(content) == []


def test_damage_stops_the_job(spark):
    damaged = spark.createDataFrame([(b"{",)], "content binary")
    with pytest.raises(Exception, match="damaged JSON"):
        ledger.manifest_from_documents(damaged).collect()
    assert ledger.manifest_from_documents(damaged.limit(0)).collect() == []


def test_written_documents_read_back(spark, scratch):
    rows = [("f", "2024-01", "é \" \\ \n", "", "r", None, 5, 7, "c", True), ("f", "2024-02/x", "s", "u", "", 0, None, None, "", False)]
    frame = spark.createDataFrame(rows, ledger.MANIFEST_SCHEMA)
    book = ledger.Ledger(spark, scratch, ledger.MANIFEST_DOCUMENT)
    assert not book.exists() and book.read().collect() == []
    book.fold(frame)
    assert sorted(map(tuple, book.read().collect())) == sorted(rows)
    raw = json.loads(open(f"{scratch}/manifest.json", "rb").read())
    assert raw["entries"]["f/2024-01"]["rows"] is None and raw["entries"]["f/2024-01"]["adopted"] is True
    assert "adopted" not in raw["entries"]["f/2024-02/x"]
    book.fold(without=frame.select("family", "period"))
    assert json.loads(open(f"{scratch}/manifest.json", "rb").read()) == {"entries": {}, "schema_version": 1}


def test_runs_at_once_lose_no_entry(spark, scratch):
    """Writers that log and fold at the same time, with a lock that a dead run left behind."""
    with open(f"{scratch}/manifest.lock", "w") as f:
        f.write(f"{time.time() - 2 * ledger.LOCK_SECONDS:.0f} dead")

    def write(run):
        book = ledger.Ledger(spark, scratch, ledger.MANIFEST_DOCUMENT)
        for n in range(3):
            book.append([{"family": f"f{run}", "period": f"{n}", **entry(rows=n), "adopted": False},
                         {"family": "both", "period": "x", **entry(rows=n), "adopted": False}])
            book.fold()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(4)))
    got = {(r["family"], r["period"]): r["rows"] for r in ledger.Ledger(spark, scratch, ledger.MANIFEST_DOCUMENT).read().collect()}
    assert got == {**{(f"f{run}", f"{n}"): n for run in range(4) for n in range(3)}, ("both", "x"): 2}
    assert not os.path.exists(f"{scratch}/manifest.lock")


def test_log_of_a_stopped_run_counts(spark, scratch):
    book = ledger.Ledger(spark, scratch, ledger.MANIFEST_DOCUMENT)
    for rows in (1, 2):
        book.append([{"family": "f", "period": "p", **entry(rows=rows), "adopted": False}])
    assert [r["rows"] for r in ledger.Ledger(spark, scratch, ledger.MANIFEST_DOCUMENT).read().collect()] == [2]


# --- pushes --------------------------------------------------------------------------


# --- upkeep of files -------------------------------------------------------------------


def test_periods_written_by_pandas_are_repaired(spark, scratch):
    frame = pd.DataFrame({"a": ["x", None, "y"], "periodo_referencia": pd.PeriodIndex(["1969-12", "2024-06", None], freq="M")})
    os.makedirs(f"{scratch}/data/f")
    frame.to_parquet(f"{scratch}/data/f/2024-06.parquet")
    lk.repair_period_columns(spark, scratch)
    table = pq.read_table(f"{scratch}/data/f/2024-06.parquet")
    assert table.to_pydict() == {"a": ["x", None, "y"], "periodo_referencia": ["1969-12", "2024-06", None]}
    assert pd.read_parquet(f"{scratch}/data/f/2024-06.parquet")["periodo_referencia"][1] == "2024-06"
