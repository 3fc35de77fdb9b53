"""Streams over files that arrive in parts, out of order and with restarts, against the batch operators."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from periodlake.plans import views
from periodlake.session import settle
from periodlake.sources.files import LakeFS
from periodlake.sources.landing import listed_pieces
from periodlake.streaming import landing_stream
from tests.landing import write_landing

SOURCES = {
    ("a", "2024-01"): b"x;y\n" + b"".join(b"%d;v\n" % n for n in range(12)),
    # Looks fine until its last line arrives.
    ("a", "2024-02"): b"x;y\n1;2\n3;4\n5;6;7\n",
    ("a", "2024-03"): b'x;y\n1;"two\nlines"\n',
    ("a", "2024-04"): b"",
}


@pytest.fixture()
def arrivals(scratch):
    """The landing tables, and its pieces as ten Parquet files in random order, of which none has arrived."""
    folder = write_landing(f"{scratch}/tables", SOURCES)
    pieces = pq.read_table(f"{folder}/source_lines.parquet")
    order = list(range(len(pieces)))
    random.Random(4).shuffle(order)
    last = next(i for i in order if pieces["content"][i].as_py() == b"5;6;7\n")
    order.remove(last)
    order.append(last)
    os.makedirs(f"{scratch}/arrived")
    waiting = []
    for n in range(10):
        part = pieces.take(order[n * len(order) // 10 : (n + 1) * len(order) // 10])
        pq.write_table(part, f"{scratch}/waiting-{n}.parquet")
        waiting.append(f"{scratch}/waiting-{n}.parquet")
    return folder, waiting, f"{scratch}/arrived", f"{scratch}/state"


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_records_stay_those_of_the_batch_reader(spark, arrivals):
    folder, waiting, arrived, state = arrivals

    def run():
        return rows(landing_stream.run_ingest_stream(spark, arrived, f"{folder}/source_files.parquet", state, 2, buckets=3))

    for path in waiting[:9]:
        shutil.copy(path, arrived)
    before = run()
    assert any("r1__n1" in r for r in before)  # accepted so far
    shutil.copy(waiting[9], arrived)
    expected = rows(views.read_text_csv(spark, folder))
    assert run() == expected and not any("r1__n1" in r for r in expected)
    assert run() == expected


def test_digests_after_a_batch_played_again(spark, arrivals):
    """A batch that was committed, but is played again as the checkpoint missed it, counts once."""
    folder, waiting, arrived, state = arrivals
    for path in waiting:
        shutil.copy(path, arrived)
    listing = landing_stream.table_glob(f"{folder}/source_files.parquet")
    expected = rows(views.fingerprint_sources(spark, folder))
    assert rows(landing_stream.run_fingerprint_stream(spark, arrived, listing, state, 4)) == expected
    files = landing_stream.FileState(spark, state, landing_stream.DIGEST_SCHEMA)
    last = max(int(name.split("-")[0]) for name in LakeFS(spark, state).children("commits"))
    again = files._counted("pieces", landing_stream.PIECES_SCHEMA, {last: files._attempts()[last]})
    again = spark.createDataFrame(again.select("path", "line_no", "content").collect(), landing_stream.PIECES_SCHEMA)
    files.update(again, last, lambda _, pieces: landing_stream.digest_pieces(pieces))
    assert rows(landing_stream.run_fingerprint_stream(spark, arrived, listing, state, 4)) == expected


def test_rows_of_an_attempt_stay_in_many_tasks(spark, scratch):
    """Finding the committed rows doesn't shuffle them: they all have the same attempt."""
    files = landing_stream.FileState(spark, scratch, landing_stream.DIGEST_SCHEMA)
    pieces = spark.createDataFrame([("p", 0, b"x")], "path string, line_no long, content binary")
    files.update(pieces, 0, lambda _, rows: landing_stream.digest_pieces(rows))
    plan = files._counted("pieces", landing_stream.PIECES_SCHEMA, files._attempts())._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_derived_listing_goes_to_the_pieces(spark):
    """Finding the listed pieces doesn't shuffle them, whatever size Spark takes the listing for."""
    pieces = spark.createDataFrame([("p", 0, b"x"), ("q", 0, b"y")], landing_stream.PIECES_SCHEMA)
    listed = listed_pieces(settle(pieces.where("path = 'p'").select("path").distinct()), pieces)
    plan = listed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r["path"] for r in listed.collect()] == ["p"]
