"""Catalog and planning operators against a plain pandas reading of the rules."""

import pandas as pd
import pytest

from periodlake.constants import RECIPE
from periodlake.plans import views
from tests import brute
from tests.conftest import data_dir


def _catalog(folder):
    entries = pd.read_parquet(f"{folder}/catalog_entries.parquet").drop_duplicates()
    fams = pd.read_parquet(f"{folder}/families.parquet")
    cat = entries.merge(fams, on="family")
    cat["period"] = [brute.normalize_period(p) or brute.period_from_name(n)
                     for p, n in zip(cat["period"], cat["resource_name"])]
    return cat[cat["period"].notna()]


def _ext(url):
    last = url.rsplit("/", 1)[-1]
    return last[last.rfind("."):] if "." in last else ""


def _plan(folder):
    cat = _catalog(folder)
    files = pd.read_parquet(f"{folder}/source_files.parquet")
    lines = pd.read_parquet(f"{folder}/source_lines.parquet")
    blobs = brute.file_bytes(files, lines)
    n = cat.groupby(["family", "period"])["resource_id"].nunique()
    single = cat.set_index(["family", "period"]).loc[n[n == 1].index].reset_index()
    single["path"] = ["files/" + f + "/" + r + "__" + nm.replace("/", "_") + _ext(u)
                      for f, r, nm, u in zip(single.family, single.resource_id, single.resource_name, single.url)]
    single["digest"] = [brute.sha(blobs[p]) if p in blobs else None for p in single.path]
    man = pd.read_parquet(f"{folder}/manifest_entries.parquet").set_index(["family", "period"])
    out = {}
    for r in single.itertuples():
        key = (r.family, r.period)
        if r.digest is None:
            reason = "not_downloaded"
        elif key not in man.index:
            reason = "new"
        elif (man.loc[key, "source_sha256"] or "") != r.digest:
            reason = "source_changed"
        elif (man.loc[key, "conversion"] or "") != RECIPE:
            reason = "recipe_changed"
        else:
            reason = "unchanged"
        out[key] = (reason != "unchanged", reason, r.digest)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_scan_catalog(spark, folder):
    want = _catalog(folder)
    got = views.scan_catalog(spark, folder).toPandas()
    key = ["resource_id", "family", "period"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, want[key].values.tolist()))


def test_plan_changes(spark, folder):
    want = _plan(folder)
    got = {(r.family, r.period): (r.upload, r.reason, r.digest) for r in views.plan_changes(spark, folder).collect()}
    assert got == want


def test_limit_plan_cuts_after_nth_upload(spark, folder):
    plan = sorted((k, v) for k, v in _plan(folder).items())
    uploads = [i for i, (_, v) in enumerate(plan) if v[0]]
    keep = plan if len(uploads) < views.RUN_LIMIT else plan[: uploads[views.RUN_LIMIT - 1] + 1]
    got = sorted((r.family, r.period) for r in views.limit_plan(spark, folder).collect())
    assert got == [k for k, _ in keep]


def test_period_texts(spark, folder):
    got = {r.raw: r.period for r in views.normalize_periods(spark, folder).collect()}
    assert got == {raw: brute.normalize_period(raw) for raw in got}
    names = {r.resource_name: r.period for r in views.period_from_name(spark, folder).collect()}
    assert names == {n: brute.period_from_name(n) for n in names}


def test_assign_batches_equals_a_loop(spark, folder):
    rows = views.assign_batches(spark, folder).collect()
    by_family = {}
    for r in rows:
        by_family.setdefault(r.family, []).append(r)
    for fam, rs in by_family.items():
        rs.sort(key=lambda r: r.period)
        batch, n, size = 1, 0, 0
        for r in rs:
            assert r.batch == batch
            n, size = n + 1, size + r.size
            if n >= 25 or size >= 2 ** 31:
                batch, n, size = batch + 1, 0, 0


def test_previous_columns_as_of(spark, folder):
    man = pd.read_parquet(f"{folder}/manifest_entries.parquet")
    got = views.previous_columns(spark, folder).collect()
    for r in got:
        earlier = man[(man.family == r.family) & (man.period < r.period) & man["columns"].notna()]
        want = None if earlier.empty else int(earlier.sort_values("period")["columns"].iloc[-1])
        assert r.previous_columns == want
