"""Structured Streaming over arriving landing pieces: digests and records kept current.

Pieces ``(path, line_no, content)`` arrive as Parquet files in any order and
over any number of micro-batches.  Hashing and record numbering need a file's
pieces in order, so a file is worked out anew whenever some of its pieces
arrive, and only then (see :class:`FileState`).  When the whole input has
arrived, the result equals the batch operators' output over the complete
tables.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodlake.functions.joins import bounded_broadcast
from periodlake.session import settle
from periodlake.sources.files import LakeFS
from periodlake.sources.formats import Landing
from periodlake.sources.landing import digest_pieces, fingerprint_sources

PIECES_SCHEMA = "path string, line_no bigint, content binary"
LISTING_SCHEMA = "path string, modification_time timestamp"
DIGEST_SCHEMA = "path string, digest string, bytes bigint, lines bigint"
RECORD_SCHEMA = "path string, record_no bigint, cells array<string>"
DEFAULT_BUCKETS = 256


class FileState:
    """What has arrived of each file, and the latest result for it, on shared storage.

    Everything is appended, nothing rewritten.  Pieces are kept by a hash
    bucket of their path, so a micro-batch reads the buckets of the files it
    touches, whatever has arrived before.  It writes results for just these
    files; a file's latest batch counts, also if that batch has no rows for it,
    as for a file that turned out to be unreadable.  A batch that is played
    again after a stop is a new attempt, and only attempts that were committed
    count, once each.
    """

    def __init__(self, spark: SparkSession, state: str, schema: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.root, self.schema, self.buckets = spark, state.rstrip("/"), schema, buckets
        self.lake = LakeFS(spark, self.root)

    def _attempts(self) -> dict[int, int]:
        """Committed attempt of each batch; of several, the last."""
        names = sorted(tuple(map(int, name.split("-"))) for name in self.lake.children("commits") if "part" not in name)
        return dict(names)

    def _counted(self, table: str, schema: str, attempts: dict[int, int]) -> DataFrame:
        """Rows of the given attempts."""
        if not attempts or not self.lake.exists(table):
            return self.spark.createDataFrame([], f"{schema}, batch bigint, attempt bigint")
        keys = self.spark.createDataFrame(list(attempts.items()), "batch bigint, attempt bigint")
        rows = self.spark.read.schema(f"{schema}, batch bigint, attempt bigint").parquet(f"{self.root}/{table}")
        # All rows of an attempt have the same key, so a shuffle by it would bring them to one task.
        return rows.join(F.broadcast(keys), ["batch", "attempt"], "left_semi")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("path"), F.lit(self.buckets)).cast("int")

    def update(self, batch: DataFrame, batch_id: int, compute: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Keep a micro-batch's pieces and work out its files anew with ``compute(paths, pieces)``."""
        attempts = self._attempts()
        attempt = time.time_ns()
        stamp = [F.lit(batch_id).cast("long").alias("batch"), F.lit(attempt).cast("long").alias("attempt")]
        batch.select("path", "line_no", "content", *stamp, self._bucket().alias("bucket")).write.mode("append").partitionBy(
            "bucket").parquet(f"{self.root}/pieces")
        attempts[batch_id] = attempt
        own = self._counted("pieces", PIECES_SCHEMA + ", bucket int", {batch_id: attempt})
        touched = settle(own.select("path", "bucket").distinct())
        hit = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        pieces = self._counted("pieces", PIECES_SCHEMA + ", bucket int", attempts).where(F.col("bucket").isin(hit))
        pieces = pieces.join(bounded_broadcast(touched.select("path")), "path", "left_semi").select("path", "line_no", "content")
        paths = touched.select("path")
        compute(paths, pieces).select("*", *stamp).write.mode("append").parquet(f"{self.root}/results")
        paths.select("*", *stamp).write.mode("append").parquet(f"{self.root}/touched")
        self.lake.write(f"commits/{batch_id}-{attempt}", b"")

    def current(self) -> DataFrame:
        """The latest result of every file."""
        attempts = self._attempts()
        latest = self._counted("touched", "path string", attempts).groupBy("path").agg(F.max("batch").alias("batch"))
        names = [field.strip().split(" ")[0] for field in self.schema.split(", ")]
        return self._counted("results", self.schema, attempts).join(
            bounded_broadcast(latest), ["path", "batch"], "left_semi").select(*names)


def _run(
    spark: SparkSession, path: str, schema: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None,
) -> None:
    """Feed what has arrived at ``path`` since the checkpoint to ``on_batch``, and stop when caught up."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader.parquet(path).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def run_fingerprint_stream(
    spark: SparkSession,
    pieces_path: str,
    listing_path: str,
    state: str,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep file digests current while pieces and listing rows arrive; run until caught up.

    ``state`` is a folder on shared storage holding the stream checkpoints,
    the arrived pieces and the results.  Returns path, digest, bytes and lines
    of every listed path.
    """
    state = state.rstrip("/")
    files = FileState(spark, state, DIGEST_SCHEMA, buckets)

    def on_pieces(batch: DataFrame, batch_id: int) -> None:
        files.update(batch, batch_id, lambda _, pieces: digest_pieces(pieces))

    def on_listing(batch: DataFrame, _: int) -> None:
        # A path listed twice counts once, so a batch played again does no harm.
        batch.select("path").write.mode("append").parquet(f"{state}/listing")

    _run(spark, pieces_path, PIECES_SCHEMA, f"{state}/checkpoints/pieces", on_pieces, max_files_per_trigger)
    _run(spark, listing_path, LISTING_SCHEMA, f"{state}/checkpoints/listing", on_listing, max_files_per_trigger)
    listing = spark.createDataFrame([], "path string")
    if LakeFS(spark, state).exists("listing"):
        listing = spark.read.schema("path string").parquet(f"{state}/listing").distinct()
    hashed = files.current()
    empty = fingerprint_sources(listing.join(hashed, "path", "left_anti"), spark.createDataFrame([], PIECES_SCHEMA))
    return hashed.join(listing, "path", "left_semi").unionByName(empty)


def run_ingest_stream(
    spark: SparkSession,
    pieces_path: str,
    listing_path: str,
    state: str,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep the records of arriving text files current; run until caught up.

    A file that is refused as lossy has no rows, also if it was accepted while
    part of it was missing.  Files that the table at ``listing_path`` doesn't
    list are left out.  Returns (path, record_no, cells).
    """
    files = FileState(spark, state, RECORD_SCHEMA, buckets)

    def on_pieces(batch: DataFrame, batch_id: int) -> None:
        files.update(batch, batch_id, lambda paths, pieces: Landing(
            paths.withColumn("modification_time", F.current_timestamp()), pieces).text_cells())

    _run(spark, pieces_path, PIECES_SCHEMA, f"{state.rstrip('/')}/checkpoints/pieces", on_pieces, max_files_per_trigger)
    return files.current().join(bounded_broadcast(spark.read.parquet(listing_path).select("path")), "path", "left_semi")


def table_glob(path: str) -> str:
    """A pattern the file stream source accepts for ``path``.

    The source needs a folder or a glob; a single Parquet file becomes a glob
    that matches exactly that file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path
