"""A small landing area with a catalog, written as the input tables of a folder."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

TEXT, LONG = pa.string(), pa.int64()
COUNTS = [("rows", LONG), ("columns", LONG), ("parquet_bytes", LONG)]
ENTRY = [("family", TEXT), ("period", TEXT), ("source_sha256", TEXT), ("source_url", TEXT), ("resource_id", TEXT), *COUNTS,
         ("conversion", TEXT)]


def write_landing(folder, months, urls=None):
    """Write tables in which ``months`` (family, period) -> bytes, or None if not landed, are the catalog.

    All sources are made up by the tests.
    """
    os.makedirs(folder, exist_ok=True)

    def put(name, rows, fields):
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), f"{folder}/{name}.parquet")

    catalog, files, lines = [], [], []
    for n, ((family, period), content) in enumerate(months.items()):
        catalog.append({"family": family, "period": period, "url": (urls or {}).get((family, period), f"http://x/{n}.csv"),
                        "resource_id": f"r{n}", "resource_name": f"n{n}", "format": "CSV"})
        if content is not None:
            path = f"files/{family}/r{n}__n{n}.csv"
            files.append({"path": path, "modification_time": datetime.datetime(2024, 1, 1)})
            lines += [{"path": path, "line_no": i, "content": p} for i, p in enumerate(content.splitlines(keepends=True))]
    put("families", [{"family": f, "title": f} for f in sorted({f for f, _ in months})], [("family", TEXT), ("title", TEXT)])
    put("catalog_entries", catalog, [(c, TEXT) for c in ("family", "period", "url", "resource_id", "resource_name", "format")])
    put("source_files", files, [("path", TEXT), ("modification_time", pa.timestamp("us"))])
    put("source_lines", lines, [("path", TEXT), ("line_no", LONG), ("content", pa.binary())])
    put("digest_registry", [], [("family", TEXT), ("filename", TEXT), ("digest", TEXT)])
    put("manifest_entries", [], [*ENTRY, ("adopted", pa.bool_())])
    put("build_records", [], [*ENTRY, ("built_at", TEXT)])
    put("lake_files", [], [("root", TEXT), ("path", TEXT), ("size", LONG)])
    return folder
