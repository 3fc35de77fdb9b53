"""Catalog, landing and planning operators against plain readings of the same tables."""

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
import pytest

from periodlake.constants import RECIPE
from periodlake.plans import jobs, views
from periodlake.plans.deployment import Deployment
from periodlake.operators import reports
from tests import brute
from tests.conftest import data_dir
from tests.test_planning import _catalog, _ext, _plan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    """Folder, catalog with the path of each resource, and the bytes of every landed file."""
    folder = data_dir(request.param)
    cat = _catalog(folder)
    cat["path"] = [f"files/{r.family}/{r.resource_id}__{r.resource_name.replace('/', '_')}{_ext(r.url)}" for r in cat.itertuples()]
    return folder, cat, brute.file_bytes(pd.read_parquet(f"{folder}/source_files.parquet"), pd.read_parquet(f"{folder}/source_lines.parquet"))


def rows(frame, *columns):
    return sorted((tuple(r[c] for c in columns) for r in frame.collect()), key=str)


def sheet(data):
    """Row number and cells of each stored row of a workbook's first sheet."""
    book = zipfile.ZipFile(io.BytesIO(data))
    name = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = ["".join(t.text or "" for t in s.iter(name + "t")) for s in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
    out = []
    for row in ElementTree.fromstring(book.read("xl/worksheets/sheet1.xml")).iter(name + "row"):
        cells = {}
        for c in row.iter(name + "c"):
            at = 0
            for letter in re.match("[A-Z]+", c.get("r"))[0]:
                at = at * 26 + ord(letter) - 64
            value = c.find(name + "v")
            text = "".join(t.text or "" for t in c.iter(name + "t")) if c.get("t") == "inlineStr" else value.text if value is not None else ""
            cells[at] = shared[int(text)] if c.get("t") == "s" else text
        out.append((int(row.get("r")), {at: text for at, text in cells.items() if text}))
    return out


def workbook(data):
    stored = sheet(data)
    widths = [max(cells, default=0) for _, cells in stored]
    head = next((i for i, w in enumerate(widths[:20]) if 2 * w > max(widths[:20])), None)
    if head is None:
        return None
    width = max(widths[head:])
    return stored[head][0], width, [(no, [cells.get(i) for i in range(1, width + 1)]) for no, cells in stored[head + 1 :] if cells]


def member(data):
    """The one CSV member of an archive, or None."""
    try:
        book = zipfile.ZipFile(io.BytesIO(data))
        names = [n for n in book.namelist() if n.lower().endswith(".csv")]
        return (names[0], book.read(names[0])) if len(names) == 1 else None
    except zipfile.BadZipFile:
        return None


def test_located_formats_and_schema(spark, tables):
    folder, cat, files = tables
    landed = cat[cat.path.isin(files)]
    assert rows(views.locate_sources(spark, folder), "resource_id", "path", "landed") == sorted(
        ((r.resource_id, r.path, r.path in files) for r in cat.itertuples()), key=str)
    kinds = {p: brute.sniff(b) for p, b in files.items()}
    assert rows(views.sniff_formats(spark, folder), "resource_id", "detected", "mislabeled") == sorted(
        ((r.resource_id, kinds[r.path], None if kinds[r.path] == "EMPTY" else r.format != kinds[r.path]) for r in landed.itertuples()), key=str)

    def has_header(path):
        kind = kinds[path]
        return {"EMPTY": lambda: False, "CSV": lambda: brute.dialect(files[path])["has_header"],
                "XLSX": lambda: any(cells for _, cells in sheet(files[path])[:20])}.get(kind, lambda: None)()

    assert rows(views.check_schema(spark, folder), "resource_id", "has_header", "ok") == sorted(
        ((r.resource_id, has_header(r.path), has_header(r.path)) for r in landed.itertuples()), key=str)


def test_containers(spark, tables):
    folder, _, files = tables
    want_books, want_archives = [], []
    for path, data in files.items():
        if brute.sniff(data) == "XLSX" and workbook(data):
            head, _, body = workbook(data)
            want_books += [(path, head, no, cells) for no, cells in body]
        if brute.sniff(data) == "ZIP" and member(data):
            name, content = member(data)
            info = brute.dialect(content)
            if info and brute.lossless(info)["lossless"]:
                want_archives += [(path, name, n, cells) for n, cells in enumerate(brute.cells(info), 1)]
    assert rows(views.read_workbooks(spark, folder), "path", "header_row", "row_no", "cells") == sorted(want_books, key=str)
    assert rows(views.read_archives(spark, folder), "path", "member", "record_no", "cells") == sorted(want_archives, key=str)


def test_stamped_and_scoped(spark, tables):
    folder, cat, files = tables
    want = []
    for r in cat.itertuples():
        if r.path in files and brute.sniff(files[r.path]) == "CSV":
            info = brute.dialect(files[r.path])
            if info and brute.lossless(info)["lossless"]:
                want += [(r.path, n + 1, r.period) for n in range(len(brute.records(info)))]
    assert rows(views.stamp_period(spark, folder), "path", "record_no", "periodo_referencia") == sorted(want, key=str)
    scope = cat[cat.family.str.startswith("beneficios_") & cat.period.between("2024-01", "2025-12")]
    assert rows(views.select_scope_benefits(spark, folder), "resource_id") == sorted(((i,) for i in scope.resource_id), key=str)


def test_requested_and_colliding_months(spark, tables):
    folder, cat, _ = tables
    requested = [f"{y}-{m:02d}" for y in range(2002, 2027) for m in range(1, 13)] + ["2099-01"]
    assert [r["period"] for r in views.unmatched_periods(spark, folder).collect()] == [p for p in requested if p not in set(cat.period)]
    ids = cat.groupby(["family", "period"])["resource_id"].agg(lambda s: sorted(set(s)))
    assert rows(views.period_collisions(spark, folder), "family", "period", "resources", "resource_ids") == sorted(
        ((*k, len(v), v) for k, v in ids.items() if len(v) > 1), key=str)


def test_builds_and_samples(spark, tables):
    folder, cat, files = tables
    plan = _plan(folder)
    builds = pd.read_parquet(f"{folder}/build_records.parquet")
    builds = builds[builds.source_sha256.notna()].fillna({"built_at": ""}).sort_values("built_at").drop_duplicates(["family", "period"], keep="last")
    listed = pd.read_parquet(f"{folder}/lake_files.parquet")
    sizes = {r.path: r.size for r in listed[listed.root == "build"].itertuples()}
    valid = {(r.family, r.period): r.source_sha256 for r in builds.itertuples()
             if r.conversion == RECIPE and sizes.get(f"data/{r.family}/{r.period}.parquet") == r.parquet_bytes}
    reusable = {k: valid.get(k) == digest for k, (_, _, digest) in plan.items() if digest}
    assert rows(views.reusable_builds(spark, folder), "family", "period", "reusable") == sorted(((*k, v) for k, v in reusable.items()), key=str)
    reasons = {k: "not_cached" if not digest else "unchanged" if reusable[k] else "sample" for k, (_, _, digest) in plan.items()}
    assert rows(views.plan_sample(spark, folder), "family", "period", "upload", "reason") == sorted(
        ((*k, r == "sample", r) for k, r in reasons.items()), key=str)

    stats = []
    for r in cat.drop_duplicates("resource_id").itertuples():
        data = files.get(r.path)
        if (r.family, r.period) not in plan or not data:
            continue
        kind, shape = brute.sniff(data), None
        if kind == "XLSX" and workbook(data):
            shape = len(workbook(data)[2]), workbook(data)[1]
        elif kind in ("CSV", "ZIP"):
            content = data if kind == "CSV" else (member(data) or (None, b""))[1]
            info = brute.dialect(content)
            if info and info["has_header"] and brute.lossless(info)["lossless"]:
                shape = len(brute.records(info)), info["header_fields"]
        if shape:
            stats.append((r.family, r.period, brute.sha(data), r.url, r.resource_id, shape[0], shape[1] + 1, RECIPE))
    assert rows(views.build_stats(spark, folder), "family", "period", "source_sha256", "source_url", "resource_id", "rows", "columns",
                "conversion") == sorted(stats, key=str)


def test_adopted_orphans(spark, tables):
    folder, cat, files = tables
    plan = _plan(folder)
    claimed = set(pd.read_parquet(f"{folder}/manifest_entries.parquet")[["family", "period"]].itertuples(index=False, name=None))
    registry = {(r.family, r.filename): r.digest for r in pd.read_parquet(f"{folder}/digest_registry.parquet").itertuples()}
    listed = pd.read_parquet(f"{folder}/lake_files.parquet").drop_duplicates(["root", "path"])
    resources = {(r.family, r.period): r for r in cat.itertuples()}
    want = []
    for f in listed[listed.root == "dest"].itertuples():
        key = tuple(f.path.removesuffix(".parquet").split("/")[1:])
        if f.path.startswith("data/") and f.path.endswith(".parquet") and key in plan and key not in claimed:
            r = resources[key]
            digest = registry.get((r.family, r.path.split("/", 2)[2])) or plan[key][2]
            if digest:
                want.append((*key, digest, r.url, r.resource_id, None, None, f.size, RECIPE, True))
    got = views.adopt_orphans(spark, folder)
    assert rows(got, *got.columns) == sorted(want, key=str)


def test_written_manifest_and_quarantine(spark, tables):
    folder, _, _ = tables
    entries = {r["key"] for r in jobs.write_manifest_document(spark, folder).collect()}
    assert entries == {f"{r['family']}/{r['period']}" for r in Deployment(spark, folder).manifest.collect()}


def test_summary_of_outcomes(spark):
    """Made-up outcomes, of which each kind counts once."""
    made = [("a", "1", True, None, None, False, False, 10), ("a", "2", True, None, "changed", True, False, 20),
            ("a", "3", True, "failed", None, False, False, None), ("a", "4", False, None, None, False, True, 40), ("a", "5", False, None, None, False, False, 50)]
    outcomes = spark.createDataFrame(
        made, "family string, period string, upload boolean, error string, note string, reused boolean, adopted boolean, parquet_bytes long")
    reusable = spark.createDataFrame([("a", "4", True), ("a", "5", False)], "family string, period string, reusable boolean")
    none, one = (spark.createDataFrame(p, "period string") for p in ([], [("2099-01",)]))
    assert tuple(reports.summarize_run(outcomes, one, reusable).first()) == (3, 2, 1, 1, 1, 10, 40, 1, "failed")
    assert tuple(reports.summarize_run(outcomes.where("error is null"), none, reusable).first()) == (2, 2, 0, 1, 1, 10, 40, 0, "ok")
