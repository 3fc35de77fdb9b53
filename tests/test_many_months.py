"""Spark jobs and tasks don't multiply with months, headers and batches."""

import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq

from periodlake.plans import jobs
from periodlake.sources import lake as lk
from periodlake.sources.control import BUILD_SCHEMA, MANIFEST_SCHEMA


def counted(spark, work):
    """Result of some work, its number of jobs and the most tasks of a stage."""
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        result = work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    ids = tracker.getJobIdsForGroup(group)
    stages = [tracker.getStageInfo(s) for j in ids for s in tracker.getJobInfo(j).stageIds]
    return result, len(ids), max(s.numTasks for s in stages if s)


def months_of(n, rows):
    return [{"family": f"f{i}", "period": "2024-01", "path": f"p{i}", "rows": rows, "names": [f"a{i}", "b"]} for i in range(n)]


def records_of(spark, n, rows):
    return spark.createDataFrame([(f"p{i}", r, [f"{r}", None]) for i in range(n) for r in range(1, rows + 1)],
                                 "path string, record_no bigint, cells array<string>")


def test_months_of_many_headers_are_written_at_once(spark, scratch):
    found = {}
    for n in (2, 12):
        months = months_of(n, 3)
        months[0]["rows"] = 0
        _, found[n], _ = counted(spark, lambda months=months, n=n: jobs._write_months(
            spark, months, lambda paths, n=n: records_of(spark, n, 3), f"{scratch}/{n}", lambda done: None))
        for i, m in enumerate(months):
            table = pq.read_table(f"{scratch}/{n}/data/{m['family']}/2024-01.parquet", partitioning=None)
            rows = range(1, 4) if i else []
            assert table.to_pydict() == {"periodo_referencia": ["2024-01" for _ in rows], f"a{i}": [f"{r}" for r in rows],
                                         "b": [None for _ in rows]}
    assert found[12] == found[2]


def test_large_months_are_written_by_many_tasks_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(lk, "FILE_RECORDS", 10)
    sizes = lk.write_records(records_of(spark, 1, 35), months_of(1, 35), scratch)
    lake = lk.LakeFS(spark, scratch)
    assert len(lake.children("data/f0/2024-01.parquet")) == 4 and sizes == {("f0", "2024-01"): lake.size("data/f0/2024-01.parquet")}
    rows = lk.lake_records(spark, scratch, [("f0", "2024-01")]).collect()
    assert sorted((r["record_no"], r["values"]) for r in rows) == [(n, [f"{n}", None]) for n in range(1, 36)]


def test_batches_are_copied_together(spark, scratch):
    found = {}
    for n in (2, 12):
        roots = jobs.Roots(build=f"{scratch}/{n}/build", dest=f"{scratch}/{n}/dest")
        lk.write_records(records_of(spark, n, 1), months_of(n, 1), roots.build)
        entries = spark.createDataFrame([(f"f{i}", "2024-01", "s", "u", "r", 1, 3, 9, "c", False) for i in range(n)], MANIFEST_SCHEMA)
        state = jobs.LakeState(entries.limit(0), spark.createDataFrame([], BUILD_SCHEMA),
                               spark.createDataFrame([], "root string, path string, size bigint"))
        (state, committed, stopped), found[n], _ = counted(
            spark, lambda state=state, roots=roots, entries=entries: jobs._publish_batches(SimpleNamespace(spark=spark), state, roots, entries))
        assert (committed, stopped, state.manifest.count()) == (n, False, n)
        assert len(lk.month_keys(lk.LakeFS(spark, roots.dest))) == n
    assert found[12] == found[2]


def test_a_task_looks_at_several_months(spark, scratch):
    months = [("f", f"{n}") for n in range(1000)]
    got, _, most = counted(spark, lambda: lk.month_footers(spark, scratch, months).collect())
    assert len(got) == 1000 and not any(r["readable"] for r in got) and most <= max(64, 8 * spark.sparkContext.defaultParallelism)
