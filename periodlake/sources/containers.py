"""ZIP archives and XLSX workbooks among the landed files.

A container needs random access to its central directory, so each archive's
pieces are brought together in one task (many archives in parallel), joined
into one buffer there, and opened with :mod:`zipfile`.  What comes out is
again a table that Spark carries on:

* :func:`archive_listing` - the member names of every archive;
* :func:`member_pieces` - the bytes of a chosen member, cut after each LF
  like the landing store's own pieces, so the text operators read it;
* :func:`workbook_rows` - the cells of a workbook's first sheet, one row per
  sheet row, for Spark to find the header in.

Only container decoding runs in Python; header detection, record counting
and writing stay in Spark.
"""

from __future__ import annotations

import io
import lzma
import pickle
import re
import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlake.constants import XLSX_WORKBOOK_MEMBER
from periodlake.sources.landing import binary_slices


def _whole_files(batches: Iterator[pa.RecordBatch], extra: str | None = None) -> Iterator[tuple]:
    """(path, bytes, extra) per run of equal path in sorted piece batches.

    ``extra`` names a column whose first value in the run is passed along.
    """
    cur = None
    tag = None
    parts: list[bytes] = []
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        paths = batch.column("path")
        tags = batch.column(extra) if extra else None
        content = batch.column("content")
        offsets, data = binary_slices(content)
        if n > 1:
            changes = pc.not_equal(paths.slice(1), paths.slice(0, n - 1))
            starts = [0] + [int(i) + 1 for i in pc.indices_nonzero(changes).to_pylist()]
        else:
            starts = [0]
        for s, e in zip(starts, starts[1:] + [n]):
            p = paths[s].as_py()
            if p != cur:
                if cur is not None:
                    yield cur, b"".join(parts), tag
                cur, parts = p, []
                tag = tags[s].as_py() if tags is not None else None
            parts.append(bytes(data[int(offsets[s]) : int(offsets[e])]))
    if cur is not None:
        yield cur, b"".join(parts), tag


def _per_file(
    pieces: DataFrame, fn: Callable[[str, bytes, object], Iterator[dict]], schema: str, extra: str | None = None
) -> DataFrame:
    """Run ``fn(path, data, extra)`` once per file; each yielded dict is an output row."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches):
        rows: list[dict] = []
        for path, data, tag in _whole_files(batches, extra):
            for row in fn(path, data, tag):
                rows.append(row)
                if len(rows) >= 2048:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))
    assert [f.name for f in arrow_schema] == names
    from periodlake.session import ship_package

    ship_package(pieces.sparkSession)
    cols = ["path", "line_no", "content"] + ([extra] if extra else [])
    ordered = pieces.select(*cols).repartition("path").sortWithinPartitions("path", "line_no")
    return ordered.mapInArrow(run, schema)


# --- archives ----------------------------------------------------------------

def _list_members(path: str, data: bytes, _tag=None) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            names = [i.filename for i in z.infolist() if not i.is_dir()]
        yield {"path": path, "readable": True, "members": names}
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        yield {"path": path, "readable": False, "members": []}


def archive_listing(pieces: DataFrame) -> DataFrame:
    """(path, readable, members) for every archive among ``pieces``.

    Feed it only files that start with a ZIP signature.
    """
    return _per_file(pieces, _list_members, "path string, readable boolean, members array<string>")


def is_workbook(members) -> F.Column:
    return F.array_contains(members, XLSX_WORKBOOK_MEMBER)


def tabular_members(members) -> F.Column:
    """Members whose name ends in '.csv', any case."""
    return F.filter(members, lambda m: F.lower(m).endswith(".csv"))


def _member_lines(path: str, data: bytes, member: str) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(data)) as z, z.open(member) as f:
        reader = io.BufferedReader(f, buffer_size=1 << 20)
        n = 0
        while True:
            line = reader.readline()
            if not line:
                break
            yield {"path": path, "member": member, "line_no": n, "content": line}
            n += 1


def member_pieces(pieces: DataFrame, chosen: DataFrame) -> DataFrame:
    """Pieces ``(path, member, line_no, content)`` of one chosen member per archive.

    ``chosen`` has (path, member).  The member's bytes are cut just after each
    LF, so they can be read by the same operators as a landed text file.
    """
    wanted = pieces.join(chosen.select("path", "member"), "path", "inner")
    return _per_file(
        wanted, _member_lines, "path string, member string, line_no long, content binary", extra="member"
    )


# --- workbooks ---------------------------------------------------------------

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find(f"{_NS_MAIN}sheets/{_NS_MAIN}sheet")
        rid = sheet.get(f"{_NS_REL}id") if sheet is not None else None
        if rid and "xl/_rels/workbook.xml.rels" in names:
            rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(f"{_NS_PKG}Relationship"):
                if rel.get("Id") == rid:
                    target = rel.get("Target", "")
                    target = target.lstrip("/") if target.startswith("/") else "xl/" + target
                    if target in names:
                        return target
    except ElementTree.ParseError:
        pass
    candidates = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    return "xl/worksheets/sheet1.xml" if "xl/worksheets/sheet1.xml" in names else candidates[0]


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in ElementTree.iterparse(f):
            if el.tag == f"{_NS_MAIN}si":
                out.append("".join(t.text or "" for t in el.iter(f"{_NS_MAIN}t")))
                el.clear()
    return out


def _sheet_rows(path: str, data: bytes, _tag=None) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        sheet = _first_sheet(z)
        order = 0
        next_row = 1
        with z.open(sheet) as f:
            for _, el in ElementTree.iterparse(f):
                if el.tag != f"{_NS_MAIN}row":
                    continue
                r = el.get("r")
                row_no = int(r) if r else next_row
                next_row = row_no + 1
                cells: dict[int, str] = {}
                next_col = 1
                for c in el.iter(f"{_NS_MAIN}c"):
                    ref = c.get("r")
                    m = _REF.match(ref) if ref else None
                    col = _col_index(m.group(1)) if m else next_col
                    next_col = col + 1
                    kind = c.get("t")
                    if kind == "inlineStr":
                        is_el = c.find(f"{_NS_MAIN}is")
                        text = "".join(t.text or "" for t in is_el.iter(f"{_NS_MAIN}t")) if is_el is not None else ""
                    else:
                        v = c.find(f"{_NS_MAIN}v")
                        text = v.text if v is not None and v.text is not None else ""
                        if kind == "s" and text != "":
                            text = shared[int(text)]
                    if text != "":
                        cells[col] = text
                width = max(cells) if cells else 0
                yield {
                    "path": path,
                    "row_order": order,
                    "row_no": row_no,
                    "cells": [cells.get(i) for i in range(1, width + 1)],
                }
                order += 1
                el.clear()


def workbook_rows(pieces: DataFrame) -> DataFrame:
    """(path, row_order, row_no, cells) for every sheet row of each workbook's first sheet.

    ``cells`` runs from column A to the row's last non-empty cell; empty or
    missing cells are null.  Feed it only files that sniff as XLSX.
    """
    return _per_file(
        pieces, _sheet_rows, "path string, row_order long, row_no long, cells array<string>"
    )


# --- one pass over all containers ------------------------------------------------

CONTAINER_SCHEMA = (
    "kind string, path string, readable boolean, members array<string>, member string, "
    "line_no long, content binary, row_order long, row_no long, cells array<string>"
)
# Bytes of unpacked rows that stay in memory until their container is read through.
SPOOL_BYTES = 32 << 20
# What damaged, encrypted or malformed containers raise while they are read.
_DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, ElementTree.ParseError,
           OSError, EOFError, ValueError, LookupError, RuntimeError)
_EMPTY = {"readable": None, "members": None, "member": None, "line_no": None, "content": None,
          "row_order": None, "row_no": None, "cells": None}


def _open_container(path: str, data: bytes, _tag=None) -> Iterator[dict]:
    """Everything later steps need from one ZIP-signature file, in one reading.

    A 'listing' row with the member names; for a workbook its first sheet's
    rows ('sheet'); for an archive with exactly one CSV member that member's
    LF-ended pieces ('member').  Contents are read through before any row is
    passed on (checksums come last), so a damaged file gives only an
    unreadable listing and the other files go on.  Meanwhile the rows wait in a
    temporary file once they outgrow ``SPOOL_BYTES``.
    """
    def contents(names: list[str]) -> Iterator[dict]:
        if XLSX_WORKBOOK_MEMBER in names:
            for row in _sheet_rows(path, data):
                yield {**_EMPTY, "kind": "sheet", **row}
            return
        tabular = [n for n in names if n.lower().endswith(".csv")]
        if len(tabular) == 1:
            for piece in _member_lines(path, data, tabular[0]):
                yield {**_EMPTY, "kind": "member", **piece}

    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            names = [i.filename for i in z.infolist() if not i.is_dir()]
        rows, n = tempfile.SpooledTemporaryFile(SPOOL_BYTES), 0
        for row in contents(names):
            pickle.dump(row, rows)
            n += 1
    except _DAMAGE:
        yield {**_EMPTY, "kind": "listing", "path": path, "readable": False, "members": []}
        return
    yield {**_EMPTY, "kind": "listing", "path": path, "readable": True, "members": names}
    with rows:
        rows.seek(0)
        for _ in range(n):
            yield pickle.load(rows)


def scan_containers(pieces: DataFrame) -> DataFrame:
    """One Python pass over ZIP-signature files; rows tagged by kind (see :func:`_open_container`)."""
    return _per_file(pieces, _open_container, CONTAINER_SCHEMA)
