"""End-to-end runs: convert, publish, rerun, resume, audit and round trip."""

import pytest
from pyspark.sql import functions as F

from periodlake.plans import jobs
from periodlake.plans.deployment import Deployment, build_stats
from periodlake.sources import lake as lk, text
from periodlake.sources.ledger import MANIFEST_DOCUMENT, Ledger
from periodlake.sources.files import LakeFS
from tests.conftest import data_dir
from tests.landing import write_landing


@pytest.fixture(scope="module")
def pushed(spark):
    folder = data_dir("sf0.001")
    d = Deployment(spark, folder)
    roots = jobs.fresh_roots(spark, "test-push")
    result = jobs.publish_push(d, jobs.initial_state(d), roots)
    return d, roots, result


def test_push_outcomes(spark, pushed):
    d, roots, result = pushed
    out = {(r.family, r.period): r for r in result.outcomes.collect()}
    stats = {(r.family, r.period): r for r in build_stats(d).collect()}
    plan = {(r.family, r.period): r for r in d.plan().collect()}
    for key, r in out.items():
        if key in plan and not r.adopted:
            # Adopted months are planned against the manifest with the adoption merged in.
            assert r.upload == plan[key].upload and r.reason == plan[key].reason
        if r.upload and r.error is None:
            assert key in stats
        if r.upload and key in plan and plan[key].reason != "not_downloaded" and key in stats:
            assert r.error is None
        if r.upload and key not in stats:
            assert r.error is not None and not r.reused


def test_every_claim_has_its_data(spark, pushed):
    d, roots, result = pushed
    dest = lk.LakeFS(spark, roots.dest)
    build = lk.LakeFS(spark, roots.build)
    converted = [(r.family, r.period) for r in result.outcomes.where(
        F.col("upload") & F.col("error").isNull()).collect()]
    assert converted
    for fam, per in converted:
        assert build.exists(lk.month_rel(fam, per))
        assert dest.exists(lk.month_rel(fam, per))
    written = Ledger(spark, roots.dest, MANIFEST_DOCUMENT).read()
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, result.state.manifest.collect()))


def test_roundtrip_is_lossless(spark, pushed):
    d, roots, result = pushed
    assert jobs.text_roundtrip_check(d, result.outcomes, roots.dest).count() == 0


def test_lake_records_match_months_read_one_by_one(spark, pushed):
    d, roots, result = pushed
    converted = sorted((r.family, r.period) for r in result.outcomes.where(
        F.col("upload") & F.col("error").isNull() & ~F.col("reused")).collect())
    got = {}
    for r in lk.lake_records(spark, roots.dest, converted).collect():
        got.setdefault((r.family, r.period), []).append((r.record_no, list(r.values), list(r.names)))
    for fam, per in converted:
        month = spark.read.parquet(f"{roots.dest}/{lk.month_rel(fam, per)}")
        names = [c for c in month.columns if c != "periodo_referencia"]
        files = sorted({r.f for r in month.select(F.col("_metadata.file_name").alias("f")).collect()})
        expected = []
        for name in files:
            rows = month.where(F.col("_metadata.file_name") == name).select(
                F.col("_metadata.row_index").alias("i"), *[F.col(f"`{c}`") for c in names]
            ).collect()
            expected.extend([list(r)[1:] for r in sorted(rows, key=lambda r: r.i)])
        have = sorted(got.get((fam, per), []))
        assert [h[0] for h in have] == list(range(1, len(expected) + 1))
        assert [h[1] for h in have] == expected
        assert all(h[2] == names for h in have)


def test_audit(spark, pushed):
    d, roots, result = pushed
    rows = jobs.audit_published(spark, result.state.manifest, roots.dest).collect()
    present = [r for r in rows if r.present]
    assert present and all(r.all_text and r.period_ok for r in present)
    assert all(r.rows_match is not False for r in present)


def test_second_push_uploads_only_failures(spark, pushed):
    d, roots, result = pushed
    again = jobs.publish_push(d, result.state, roots)
    uploads = again.outcomes.where("upload").collect()
    assert all(r.error is not None for r in uploads)


def test_sample_then_push_reuses_builds(spark):
    folder = data_dir("sf0.001")
    d = Deployment(spark, folder)
    roots = jobs.fresh_roots(spark, "test-sample")
    sampled = jobs.publish_sample(d, jobs.initial_state(d), roots)
    assert all(r.error is not None or r.rows is not None for r in sampled.outcomes.where("upload").collect())
    pushed = jobs.publish_push(d, sampled.state, roots)
    stats = {(r.family, r.period) for r in build_stats(d).collect()}
    for r in pushed.outcomes.where("upload").collect():
        if (r.family, r.period) in stats:
            assert r.reused, (r.family, r.period)


def test_resume_after_stop(spark):
    folder = data_dir("sf0.001")
    d = Deployment(spark, folder)
    roots = jobs.fresh_roots(spark, "test-resume")
    stopped = jobs.publish_push(d, jobs.initial_state(d), roots, stop_after_batches=1)
    assert stopped.status == "interrupted"
    dest = lk.LakeFS(spark, roots.dest)
    before = {tuple(r) for r in jobs.initial_state(d).manifest.select("family", "period", "source_sha256").collect()}
    adopted = {(r.family, r.period) for r in stopped.outcomes.where("adopted").collect()}
    written = [r for r in stopped.state.manifest.collect()
               if (r.family, r.period, r.source_sha256) not in before and (r.family, r.period) not in adopted]
    assert written
    for r in written:
        assert dest.exists(lk.month_rel(r.family, r.period))
    finished = jobs.publish_push(d, stopped.state, roots)
    final = {(r.family, r.period): r.reason for r in d.plan(finished.state.manifest).collect()}
    for r in build_stats(d).collect():
        assert final[(r.family, r.period)] == "unchanged"


def test_headers_that_differ_in_case_or_name_the_month(spark, scratch):
    """Every convertible month is published, whatever its columns are called, and reads back exactly."""
    sources = {
        ("a", "2024-01"): b"CID;cid;x.y\n1;2;3\n4;;6\n",
        ("a", "2024-02"): b"periodo_referencia;v\n2024-02;1\n",
        ("a", "2024-03"): b"k;k;k.1\n1;2;3\n",
        ("a", "2024-04"): b"CID;cid\n",
        ("a", "2024-05"): b"plain;`q`\n7;8\n",
    }
    d = Deployment(spark, write_landing(scratch, sources))
    roots = jobs.fresh_roots(spark, "test-names")
    result = jobs.publish_push(d, jobs.initial_state(d), roots)
    assert not result.outcomes.where("error is not null or not upload").count()
    names = {r["period"]: r["names"] for r in lk.month_footers(spark, roots.dest, list(sources)).collect()}
    month = "periodo_referencia"
    assert names == {"2024-01": [month, "CID", "cid", "x.y"], "2024-02": [month, month + ".1", "v"],
                     "2024-03": [month, "k", "k.1", "k.1.1"],
                     "2024-04": [month, "CID", "cid"], "2024-05": [month, "plain", "`q`"]}
    values = {}
    for r in lk.lake_records(spark, roots.dest, list(sources)).orderBy("record_no").collect():
        values.setdefault(r["period"], []).append(r["values"])
    assert values == {"2024-01": [["1", "2", "3"], ["4", None, "6"]], "2024-02": [["2024-02", "1"]],
                      "2024-03": [["1", "2", "3"]], "2024-05": [["7", "8"]]}
    assert jobs.text_roundtrip_check(d, result.outcomes, roots.dest).count() == 0
    family = lk.read_family(spark, roots.dest, "a")
    assert family.count() == 5 and {"CID", "cid"} <= set(family.columns)
    assert all(r.present and r.all_text and r.period_ok and r.rows_match
               for r in jobs.audit_published(spark, result.state.manifest, roots.dest).collect())


def test_audit_goes_on_past_a_damaged_month(spark, scratch):
    d = Deployment(spark, write_landing(scratch, {("a", "2024-01"): b"x;y\n1;2\n", ("a", "2024-02"): b"x;y\n1;2\n"}))
    roots = jobs.fresh_roots(spark, "test-damaged")
    result = jobs.publish_push(d, jobs.initial_state(d), roots)
    lake = LakeFS(spark, roots.dest)
    lake.set_aside("data/a/2024-01.parquet")
    lake.write("data/a/2024-01.parquet", b"PAR1 damaged for this test")
    got = {r["period"]: (r["claimed"], r["present"], r["rows_read"])
           for r in jobs.audit_published(spark, result.state.manifest, roots.dest).collect()}
    assert got == {"2024-01": (True, False, None), "2024-02": (True, True, 1)}


def test_a_source_that_cannot_be_read_fails_alone(spark, scratch):
    """The records of one made-up file raise an error when they are derived."""
    d = Deployment(spark, write_landing(scratch, {("a", f"2024-0{n}"): b"x;y\n1;2\n" for n in range(1, 4)}))
    todo = [{**r.asDict(), "names": ["x", "y"], "rows": 1} for r in d.month_digests.collect()]
    bad = next(m for m in todo if m["period"] == "2024-02")["path"]

    def records_of(paths):
        records = jobs.source_records(d.restricted_to(spark.createDataFrame([(p,) for p in paths], "path string")))
        return records.withColumn("record_no", F.when(
            F.col("path") == bad, F.raise_error(F.lit("damaged for this test"))).otherwise(F.col("record_no")).cast("long"))

    roots, done = jobs.fresh_roots(spark, "test-alone"), []
    failed = jobs._write_months(spark, todo, records_of, roots.build, done.extend)
    assert [m["path"] for m in failed] == [bad] and "damaged for this test" in failed[0]["error"]
    assert sorted(m["period"] for m in done) == ["2024-01", "2024-03"]
    assert sorted(lk.month_keys(LakeFS(spark, roots.build))) == sorted(("a", m["period"]) for m in done)


def test_directed_push(spark, scratch):
    """Only the months asked for, up to the limit; a month nobody has makes the run fail."""
    sources = {(f, p): b"x;y\n1;2\n" for f in ("a", "b", "c") for p in ("2024-01", "2024-02", "2024-03")}
    sources["a", "2024-02"] = None
    d = Deployment(spark, write_landing(scratch, sources))
    roots = jobs.fresh_roots(spark, "test-directed")
    result = jobs.publish_push(d, jobs.initial_state(d), roots, families=["a", "b"], periods=["2024-02", "2024-03", "2099-01"],
                               limit=3)
    got = sorted((r["family"], r["period"], r["upload"], r["error"] is not None) for r in result.outcomes.collect())
    assert got == [("a", "2024-02", True, True), ("a", "2024-03", True, False), ("b", "2024-02", True, False)]
    assert result.status == "failed" and result.summary.first()["unmatched"] == 1
    assert sorted(lk.month_keys(LakeFS(spark, roots.dest))) == [("a", "2024-03"), ("b", "2024-02")]
    sampled = jobs.publish_sample(d, jobs.initial_state(d), roots, families=["c"], periods=["2024-01"], limit=1)
    assert [(r["family"], r["period"]) for r in sampled.outcomes.collect()] == [("c", "2024-01")] and sampled.status != "failed"


def test_throughput_classes_read_their_own_sources(spark, scratch, monkeypatch):
    """A class of source sizes is converted from the bytes of its own files only."""
    folder = write_landing(scratch, {("f", "2024-01"): b"a;b\n1;2\n", ("f", "2024-02"): b"a;b\n" + b"1;2\n" * 50,
                                     ("f", "2024-03"): b"a;b\n3;4\n"})
    read, convert = [], jobs.convert_months

    def watched(d, *args, **kwargs):
        read.append(sorted(r["path"].rsplit("/", 1)[1] for r in d.source_lines.select("path").distinct().collect()))
        return convert(d, *args, **kwargs)

    monkeypatch.setattr(jobs, "convert_months", watched)
    got = {r["size_class"]: (r["months"], r["rows"], r["source_bytes"]) for r in jobs.conversion_throughput(spark, folder).collect()}
    assert got == {1: (2, 2, 16), 3: (1, 50, 204)}
    assert read == [["r0__n0.csv", "r2__n2.csv"], ["r1__n1.csv"]]


def test_what_is_derived_already_is_not_derived_for_some_months(spark, scratch, monkeypatch):
    d = Deployment(spark, write_landing(scratch, {("a", "2024-01"): b"x;y\n1;2\n", ("a", "2024-02"): b"x;y\n3;4\n5;6\n"}))
    assert build_stats(d).count() == 2
    monkeypatch.setattr(text, "record_lines", None)
    chosen = d.month_digests.where("period = '2024-02'").select("path")
    assert sorted(r.cells for r in jobs.source_records(d.restricted_to(chosen)).collect()) == [["3", "4"], ["5", "6"]]
