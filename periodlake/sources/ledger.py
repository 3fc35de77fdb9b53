"""Manifest and build index as JSON documents in the lake, safe to update from several runs.

A document is ``{"entries": {"<family>/<period>": {...}}, "schema_version": 1}``.
A run that publishes thousands of months doesn't rewrite it for each batch: it
drops a small file with the batch's entries into the log folder beside the
document, and folds the log into the document at the end.  Folding happens
under a lock and keeps everybody's entries, so runs at the same time lose
nothing, and what a stopped run has logged is folded in by the next one.
"""

from __future__ import annotations

import contextlib
import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.constants import SCHEMA_VERSION
from periodlake.session import settle, ship_package
from periodlake.sources.control import BUILD_COLUMNS, BUILD_SCHEMA, MANIFEST_COLUMNS, MANIFEST_SCHEMA
from periodlake.sources.files import LakeFS, open_root

MANIFEST_DOCUMENT = "manifest.json"
BUILD_DOCUMENT = "build-index.json"
# Months taken out of the lake, with the digest of the source they had then.
WITHDRAWN_DOCUMENT = "withdrawn.json"

# A lock older than this belongs to a run that has died; folding takes seconds.
LOCK_SECONDS = 900

TEXT_FIELDS = ("source_sha256", "source_url", "resource_id", "conversion")
COUNT_FIELDS = ("rows", "columns", "parquet_bytes")


class MalformedDocument(ValueError):
    """A document that can't be trusted; reading it as empty would republish everything."""


def _unique(pairs: list[tuple[str, object]]) -> dict[str, object]:
    out = dict(pairs)
    if len(out) < len(pairs):
        raise MalformedDocument("a name occurs twice in one object")
    return out


def document_entries(content: bytes) -> dict[str, dict]:
    """Entries of a document by key, or MalformedDocument if it isn't exactly a document."""
    try:
        document = json.loads(content.decode("utf-8"), object_pairs_hook=_unique)
    except (UnicodeDecodeError, json.JSONDecodeError, RecursionError) as damage:
        raise MalformedDocument(f"damaged JSON: {damage}") from damage
    if not isinstance(document, dict) or not isinstance(document.get("entries"), dict):
        raise MalformedDocument("no object 'entries'")
    version = document.get("schema_version")
    if isinstance(version, bool) or version != SCHEMA_VERSION:
        raise MalformedDocument(f"schema_version is {version!r}, not {SCHEMA_VERSION}")
    for key, entry in document["entries"].items():
        if "/" not in key or not isinstance(entry, dict):
            raise MalformedDocument(f"entry {key!r} is no month")
    return document["entries"]


def manifest_row(key: str, entry: dict) -> dict:
    """A manifest entry as a row; absent texts are '', absent counts null, other types refused."""
    family, _, period = key.partition("/")
    row = {"family": family, "period": period}
    for name in TEXT_FIELDS:
        value = entry.get(name)
        if not isinstance(value, str | None):
            raise MalformedDocument(f"{name} of {key!r} is no text")
        row[name] = value or ""
    for name in COUNT_FIELDS:
        value = entry.get(name)
        if isinstance(value, bool) or not isinstance(value, int | None):
            raise MalformedDocument(f"{name} of {key!r} is no whole number")
        row[name] = value
    if not isinstance(entry.get("adopted"), bool | None):
        raise MalformedDocument(f"adopted of {key!r} is neither true nor false")
    row["adopted"] = bool(entry.get("adopted"))
    return row


def _manifest_rows(content: bytes) -> list[dict]:
    return [manifest_row(key, entry) for key, entry in document_entries(content).items()]


def _build_rows(content: bytes) -> list[dict]:
    """Usable build records; the index only saves work, so damage costs records, not the run."""
    try:
        entries = document_entries(content)
    except MalformedDocument:
        return []
    rows = []
    for key, entry in entries.items():
        try:
            row = manifest_row(key, entry)
        except MalformedDocument:
            continue
        if row["source_sha256"]:
            built = entry.get("built_at")
            rows.append({**row, **{n: row[n] or 0 for n in COUNT_FIELDS}, "built_at": built if isinstance(built, str) else ""})
    return rows


def _parsed(documents: DataFrame, strict: bool) -> DataFrame:
    """Rows of the documents (age, content), each parsed by one task, with the age of their document."""
    ship_package(documents.sparkSession)
    rows_of, columns = (_manifest_rows, MANIFEST_COLUMNS) if strict else (_build_rows, BUILD_COLUMNS)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {**dict.fromkeys(COUNT_FIELDS, pa.int64()), "adopted": pa.bool_(), "age": pa.int64()}
        fields = pa.schema([(c, types.get(c, pa.string())) for c in [*columns, "age"]])
        for batch in batches:
            for age, content in zip(batch.column("age").to_pylist(), batch.column("content"), strict=True):
                rows = [{**row, "age": age} for row in rows_of(content.as_py())]
                yield from pa.Table.from_pylist(rows, fields).to_batches(max_chunksize=10_000)

    return documents.select(F.col("age").cast("long").alias("age"), "content").mapInArrow(
        parse, (MANIFEST_SCHEMA if strict else BUILD_SCHEMA) + ", age long")


def manifest_from_documents(documents: DataFrame) -> DataFrame:
    """Manifest rows of a document given as a row with its ``content``; no row gives an empty manifest.

    Reading the rows fails on damaged JSON, another version, a missing
    ``entries`` object, an entry that is no object and a field of a wrong
    type.  Unknown fields are ignored.
    """
    return _parsed(documents.select(F.lit(0).alias("age"), "content"), True).drop("age")


def builds_from_documents(documents: DataFrame) -> DataFrame:
    """Build records of an index document; an unreadable one, or an unusable record, gives no rows."""
    return _parsed(documents.select(F.lit(0).alias("age"), "content"), False).drop("age")


def _entry(row: dict) -> dict:
    """Fields of a row as the document keeps them: nulls written, ``adopted`` only when true."""
    return {k: v for k, v in row.items() if k not in ("family", "period") and (k != "adopted" or v)}


def _text(row: dict) -> str:
    """JSON text of a row's entry."""
    return json.dumps(_entry(row), ensure_ascii=False, sort_keys=True)


def _document(entries: Iterable[tuple[str, str]]) -> Iterator[bytes]:
    """A document in pieces, from keys and JSON texts in order of key."""
    yield b'{"entries": {'
    for n, (key, text) in enumerate(entries):
        yield f"{',' if n else ''}\n{json.dumps(key, ensure_ascii=False)}: {text}".encode()
    yield f'\n}}, "schema_version": {SCHEMA_VERSION}}}\n'.encode()


class Ledger:
    """One document of a lake root with its log: read, log a batch, fold."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.lake = LakeFS(spark, root)
        self.log = name.removesuffix(".json") + "-log"
        self._strict = name != BUILD_DOCUMENT
        self._columns = MANIFEST_COLUMNS if self._strict else BUILD_COLUMNS

    def _rows(self, log: list[str]) -> DataFrame:
        """Rows of the document (age 0) and of log files (ages from 1), read where they are parsed."""
        root = self.lake.root
        ship_package(self.spark)

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base = open_root(root)
            for batch in batches:
                for age, name in zip(*(batch.column(c).to_pylist() for c in ("age", "name")), strict=True):
                    with fs.open_input_stream(f"{base}/{name}") as f:
                        yield pa.RecordBatch.from_pydict({"age": [age], "content": [f.read()]})

        names = ([(0, self.name)] if self.lake.exists(self.name) else []) + list(enumerate(log, 1))
        files = self.spark.createDataFrame(names, "age long, name string")
        return _parsed(files.mapInArrow(fetch, "age long, content binary"), self._strict)

    def exists(self) -> bool:
        return self.lake.exists(self.name)

    def _pending(self) -> list[str]:
        return [f"{self.log}/{n}" for n in self.lake.children(self.log) if n.endswith(".json")]

    def read(self) -> DataFrame:
        """The rows of the document, after anything left in the log is folded in.

        A malformed manifest raises here, before a run changes anything.
        """
        if self._pending():
            self.fold()
        return settle(self._rows([]).drop("age"))

    def append(self, rows: list[dict]) -> None:
        """Log the entries of one batch: a small file that appears as a whole."""
        if rows:
            entries = sorted((f"{r['family']}/{r['period']}", _text(r)) for r in rows)
            self.lake.write(f"{self.log}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}.json", b"".join(_document(entries)))

    def fold(self, rows: DataFrame | None = None, only_new: bool = False, without: DataFrame | None = None) -> None:
        """Write the document anew with the log's entries and ``rows`` merged in, less the keys of ``without``.

        Of entries with the same key the newest counts: document, log in order
        of time, then ``rows``.  With ``only_new``, ``rows`` only fill in what
        is missing.  Folded log files are renamed, so they count once.
        """
        with _lock(self.lake, self.name.removesuffix(".json") + ".lock") as still_held:
            log = self._pending()
            every = self._rows(log)
            if rows is not None:
                age = -1 if only_new else len(log) + 1
                every = every.unionByName(rows.select(*self._columns, F.lit(age).cast("long").alias("age")))
            rest = [c for c in self._columns if c not in ("family", "period")]
            newest = every.groupBy("family", "period").agg(F.max_by(F.struct(*rest), "age").alias("e"))
            newest = newest.select("family", "period", "e.*")
            staged = self._staged(newest if without is None else newest.join(without, ["family", "period"], "left_anti"))
            still_held()
            self.lake.move(staged, self.name)
            for name in log:
                self.lake.move(name, name.removesuffix(".json") + ".folded")

    def _staged(self, rows: DataFrame) -> str:
        """Write a document of the rows, sorted by key, as a stream from one task; returns its temporary name."""
        root, name = self.lake.root, self.name
        self.lake.mkdirs("")

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base = open_root(root)
            staged = f"{name}.part-{uuid.uuid4().hex[:12]}"
            with fs.open_output_stream(f"{base}/{staged}") as f:
                for piece in _document((f"{r['family']}/{r['period']}", _text(r)) for b in batches for r in b.to_pylist()):
                    f.write(piece)
            yield pa.RecordBatch.from_pydict({"name": [staged]})

        one = rows.select(*self._columns).repartition(1).sortWithinPartitions(F.concat("family", F.lit("/"), "period"))
        written = one.mapInArrow(write, "name string").collect()
        if written:
            return written[0]["name"]
        staged = f"{name}.part-{uuid.uuid4().hex[:12]}"  # no rows, so Spark ran no task
        self.lake.write(staged, b"".join(_document([])))
        return staged


@contextlib.contextmanager
def _lock(lake: LakeFS, name: str) -> Iterator[Callable[[], None]]:
    """Exclusive right to write one document; yields a check that the lock is still held.

    The lock is a file that only one run can create.  One that is older than
    ``LOCK_SECONDS`` was left by a run that died, and is moved aside.
    """
    mine = f"{time.time():.0f} {uuid.uuid4().hex}".encode()
    lake.mkdirs("")
    while not lake.create(name, mine):
        held = lake.read(name)
        if held and time.time() - int(held.split()[0]) > LOCK_SECONDS:
            dead = f"{name}.dead-{uuid.uuid4().hex[:12]}"
            with contextlib.suppress(OSError):
                lake.move(name, dead)
                if lake.read(dead) != held:  # another run has just taken over
                    lake.move(dead, name)
        else:
            time.sleep(0.2)

    def still_held() -> None:
        if lake.read(name) != mine:
            raise RuntimeError(f"lost {lake.path(name)} after {LOCK_SECONDS} seconds; nothing was changed")

    try:
        yield still_held
    finally:
        if lake.read(name) == mine:
            lake.delete(name)
