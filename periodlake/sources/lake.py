"""Months of the Parquet lake: writing, reading and inspecting them.

Layout under a root (the build cache and the published lake share it)::

    data/<family>/<period>.parquet    a month: one Parquet file, or a folder of them
    manifest.json, build-index.json   what is published, what is built (see ledger)
    superseded/                       months that a later edition has replaced

A month is written into a staging folder first and renamed into place only
when complete, so a failed write leaves nothing under its stable name.
"""

from __future__ import annotations

import contextlib
import itertools
import json
import operator
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from periodlake.constants import PERIOD_COLUMN
from periodlake.functions.joins import bounded_broadcast
from periodlake.session import exact_names, settle, ship_package
from periodlake.sources.files import LakeFS, is_data, open_root
from periodlake.sources.landing import runs

Month = tuple[str, str]


def month_rel(family: str, period: str) -> str:
    return f"data/{family}/{period}.parquet"


# --- month files -------------------------------------------------------------

def stored_names(names: list[str]) -> list[str]:
    """Column names of a month file whose header has these names, each of them once.

    A header that already has a month column keeps it under a numbered name,
    like any repeated name, as the month column proper comes first.
    """
    out = [PERIOD_COLUMN]
    for name in names:
        unique, n = name, 0
        while unique in out or (n and unique in names):
            n += 1
            unique = f"{name}.{n}"
        out.append(unique)
    return out[1:]


# Records of a month that share one file, and bytes of them that are encoded at a time.
FILE_RECORDS = 1 << 18
GROUP_BYTES = 64 << 20


def write_records(records: DataFrame, months: list[dict], staging: str) -> dict[Month, int]:
    """Write months into the folder ``staging``, each with the columns of its own header; returns their lengths.

    ``records`` has path, record_no and cells; each month has family, period,
    path, rows and names.  One job writes all of them, whatever their headers:
    a task writes whole files, each a run of ``FILE_RECORDS`` record numbers of
    a month, so a large month is written by many tasks and a small one costs a
    file, not a job.  File names follow the order of the records.  A month
    without records is one file that holds just the columns.
    """
    spark = records.sparkSession
    ship_package(spark)
    layouts: dict[tuple[str, ...], int] = {}
    rows = [(m["path"], m["family"], m["period"], layouts.setdefault(tuple(stored_names(m["names"])), len(layouts)),
             m["rows"] > 0) for m in months]
    schemas = [pa.schema([(n, pa.string()) for n in [PERIOD_COLUMN, *names]]) for names in layouts]
    of_path = spark.createDataFrame(rows, "path string, family string, period string, layout int, filled boolean")
    kept = ["family", "period", "layout", "record_no", "cells"]
    filled = records.join(bounded_broadcast(of_path.where("filled")), "path").select(*kept)
    bare = of_path.where("not filled").select(
        "family", "period", "layout", F.lit(0).cast("long").alias("record_no"), F.lit(None).cast("array<string>").alias("cells"))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            for start, end in runs(batch, ("family", "period", "part")):
                rows = batch.slice(start, end - start)
                yield tuple(rows.column(c)[0].as_py() for c in ("family", "period", "part", "layout")), rows

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_root(staging)
        for (family, period, part, layout), runs in itertools.groupby(files(batches), key=operator.itemgetter(0)):
            folder = f"{base}/{month_rel(family, period)}"
            fs.create_dir(folder, recursive=True)
            # A task that is repeated writes the same file again, under a name of its own until it is complete.
            name, staged = f"{folder}/part-{part:06d}.parquet", f"{folder}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(staged) as sink, pq.ParquetWriter(sink, schemas[layout], compression="zstd") as out:
                for group in _groups(_as_columns(rows, schemas[layout]) for _, rows in runs):
                    out.write_table(group, row_group_size=max(1, group.num_rows))
            fs.move(staged, name)
            yield pa.RecordBatch.from_pydict({"family": [family], "period": [period], "bytes": [fs.get_file_info(name).size]})

    numbered = filled.unionByName(bare).withColumn("part", F.floor(F.col("record_no") / FILE_RECORDS).cast("int"))
    ordered = numbered.repartition("family", "period", "part").sortWithinPartitions("family", "period", "part", "record_no")
    written = ordered.mapInArrow(write, "family string, period string, bytes long").groupBy("family", "period").agg(
        F.sum("bytes").alias("bytes"))
    return {(r["family"], r["period"]): r["bytes"] for r in written.collect()}


def _as_columns(rows: pa.RecordBatch, schema: pa.Schema) -> pa.Table:
    """Records of one month as the columns of its file."""
    rows = rows.filter(pc.is_valid(rows.column("cells")))
    cells = [pc.list_element(rows.column("cells"), i) for i in range(len(schema) - 1)]
    return pa.Table.from_arrays([c.cast(pa.string()) for c in [rows.column("period"), *cells]], schema=schema)


def _groups(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """The tables joined to row groups of about ``GROUP_BYTES``."""
    held, size = [], 0
    for table in tables:
        held.append(table)
        size += table.nbytes
        if size >= GROUP_BYTES:
            yield pa.concat_tables(held)
            held, size = [], 0
    if held:
        yield pa.concat_tables(held)


def month_keys(lake: LakeFS) -> list[tuple[str, str]]:
    """(family, period) of every month whose files stand under the root of ``lake``."""
    return [(family, name.removesuffix(".parquet")) for family in lake.children("data")
            for name in lake.children(f"data/{family}") if name.endswith(".parquet")]


def read_family(spark: SparkSession, root: str, family: str, periods: list[str] | None = None) -> DataFrame:
    """All published months of a family as one table, columns aligned by name.

    Months may differ in columns; a column absent from a month is null there.
    Where names differ in case only, the table belongs to a session that tells
    them apart.
    """
    months = [m for m in month_keys(LakeFS(spark, root)) if m[0] == family and (periods is None or m[1] in periods)]
    found = month_footers(spark, root, months).where("readable").select("period", "names").collect()
    names = {n for r in found for n in r["names"]}
    if not names:
        return spark.createDataFrame([], f"{PERIOD_COLUMN} string")
    reader = exact_names(spark) if len({n.lower() for n in names}) < len(names) else spark
    paths = [f"{root.rstrip('/')}/{month_rel(family, r['period'])}" for r in found]
    return reader.read.option("mergeSchema", "true").parquet(*sorted(paths))


def _parts(fs: pafs.FileSystem, month: str) -> list[str]:
    """Data files of a month in order of name: the file itself, or those of its folder."""
    if fs.get_file_info(month).type != pafs.FileType.Directory:
        return [month]
    return sorted(i.path for i in fs.get_file_info(pafs.FileSelector(month))
                  if i.type == pafs.FileType.File and is_data(i.base_name))


def _plain(kind: pa.DataType) -> pa.DataType:
    return kind.storage_type if isinstance(kind, pa.BaseExtensionType) else kind


def month_texts(ordinals: pa.Array) -> pa.Array:
    """'YYYY-MM' of months counted from 1970-01, which is 0; nulls stay null."""
    return pa.array([None if n is None else f"{1970 + n // 12:04d}-{n % 12 + 1:02d}" for n in ordinals.to_pylist()], pa.string())


def _tasks(spark: SparkSession, months: list) -> int:
    """Number of tasks for work on month files: each takes several, as starting it costs more than a small month."""
    return max(1, min(len(months), max(64, 8 * spark.sparkContext.defaultParallelism)))


FOOTERS = ("family string, period string, part long, readable boolean, rows long, bytes long, names array<string>, "
           "all_text boolean, numeric_period boolean, first_period string, last_period string, no_period long")


def month_footers(spark: SparkSession, root: str, months: list[Month], values: bool = False) -> DataFrame:
    """What each month's files say about themselves, one row for each month.

    Columns: readable (false if any file of the month isn't Parquet that can
    be read), rows, bytes, names (columns in order), all_text and
    numeric_period.  With ``values`` the month column is read too: its least
    and greatest value as text and its number of nulls.  A damaged file only
    makes its own month unreadable.
    """
    ship_package(spark)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_root(root)
        for batch in batches:
            for family, period in zip(*(batch.column(c).to_pylist() for c in ("family", "period")), strict=True):
                files = _parts(fs, f"{base}/{month_rel(family, period)}")
                yield pa.RecordBatch.from_pydict({"family": [family] * len(files), "period": [period] * len(files),
                                                  "part": list(range(len(files))), "file": files})

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = open_root(root)
        for batch in batches:
            for row in batch.to_pylist():
                facts = {"readable": False}
                with contextlib.suppress(OSError, pa.ArrowException):
                    facts = _file_facts(fs, row.pop("file"), values)
                yield pa.RecordBatch.from_pylist([{**row, **facts}], _FACTS)

    keys = spark.createDataFrame(months, "family string, period string")
    tasks = _tasks(spark, months)
    files = keys.repartition(tasks).mapInArrow(split, "family string, period string, part long, file string")
    first = F.min_by(F.struct("names", "numeric_period"), "part")
    return files.repartition(tasks, "file").mapInArrow(look, FOOTERS).groupBy("family", "period").agg(
        F.bool_and("readable").alias("readable"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"),
        first["names"].alias("names"), F.bool_and("all_text").alias("all_text"),
        first["numeric_period"].alias("numeric_period"), F.min("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"), F.sum("no_period").alias("no_period"))


_FACTS = pa.schema([
    ("family", pa.string()), ("period", pa.string()), ("part", pa.int64()), ("readable", pa.bool_()), ("rows", pa.int64()),
    ("bytes", pa.int64()), ("names", pa.list_(pa.string())), ("all_text", pa.bool_()), ("numeric_period", pa.bool_()),
    ("first_period", pa.string()), ("last_period", pa.string()), ("no_period", pa.int64())])


def _file_facts(fs: pafs.FileSystem, path: str, values: bool) -> dict:
    """Facts of one Parquet file; raises if it can't be read."""
    with fs.open_input_file(path) as source:
        file = pq.ParquetFile(source)
        kinds = {f.name: _plain(f.type) for f in file.schema_arrow}
        kind = kinds.get(PERIOD_COLUMN)
        facts = {
            "readable": True, "rows": file.metadata.num_rows, "bytes": source.size(), "names": list(file.schema_arrow.names),
            "all_text": all(pa.types.is_string(k) or pa.types.is_large_string(k) for k in kinds.values()),
            "numeric_period": kind is not None and pa.types.is_integer(kind), "no_period": 0}
        if values and kind is not None:
            seen = []
            for batch in file.iter_batches(columns=[PERIOD_COLUMN]):
                column = batch.column(0)
                column = column.storage if isinstance(column, pa.ExtensionArray) else column
                facts["no_period"] += column.null_count
                ends = pc.min_max(column)
                seen += [ends[e] for e in ("min", "max") if ends[e].is_valid]
            seen = pa.array([x.as_py() for x in seen])
            seen = month_texts(seen) if facts["numeric_period"] else seen.cast(pa.string())
            ends = pc.min_max(seen)
            facts.update(first_period=ends["min"].as_py(), last_period=ends["max"].as_py())
        return facts


def lake_records(spark: SparkSession, root: str, months: list[Month]) -> DataFrame:
    """(family, period, record_no, values, names) of published months, values in column order after the period.

    Months that share a column layout are read by one scan, so the plan grows
    with the number of layouts, not months.  record_no is the row's position
    in its month: files in name order (the writer's range order), rows in
    file order.  Offsets come from per-file counts, so no window spans a
    whole month.  Months that can't be read are left out.
    """
    # One row per month reaches the driver: its column names.
    layouts: dict[tuple[str, ...], list[str]] = {}
    for r in month_footers(spark, root, months).where("readable").collect():
        cols = tuple(n for n in r["names"] if n != PERIOD_COLUMN)
        layouts.setdefault(cols, []).append(f"{root.rstrip('/')}/{month_rel(r['family'], r['period'])}")
    every = spark.createDataFrame(
        [], "family string, period string, __file string, __row bigint, values array<string>, names array<string>")
    file = F.col("_metadata.file_path")
    place = r"/data/([^/]+)/([^/]+)\.parquet(/[^/]*)?$"
    for cols, paths in sorted(layouts.items()):
        alike = len({c.lower() for c in cols}) < len(cols)
        reader = exact_names(spark) if alike else spark
        rows = reader.read.schema(StructType([StructField(c, StringType()) for c in cols])).parquet(*paths).select(
            F.regexp_extract(file, place, 1).alias("family"),
            F.regexp_extract(file, place, 2).alias("period"),
            F.col("_metadata.file_name").alias("__file"),
            F.col("_metadata.row_index").alias("__row"),
            F.array(*[F.col("`" + c.replace("`", "``") + "`") for c in cols]).cast("array<string>").alias("values"),
            F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("names"),
        )
        # Plans with names that differ in case only can't be joined in an ordinary session.
        every = every.unionByName(settle(rows) if alike else rows)
    per_file = every.groupBy("family", "period", "__file").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("family", "period").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("family", "period", "__file", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    return every.join(offsets, ["family", "period", "__file"], "inner").select(
        "family", "period", (F.col("__off") + F.col("__row") + 1).alias("record_no"), "values", "names"
    )


# --- changes to month files ------------------------------------------------------

def copy_months(spark: SparkSession, source: str, target: str, pairs: list[tuple[str, str]]) -> None:
    """Copy months (name below ``source``, name below ``target``) on the executors."""
    if not pairs:
        return
    ship_package(spark)

    def copy(rows: Iterator) -> None:
        (from_fs, from_base), (to_fs, to_base) = open_root(source), open_root(target)
        for row in rows:
            old, new = f"{from_base}/{row['old']}", f"{to_base}/{row['new']}"
            folder = from_fs.get_file_info(old).type == pafs.FileType.Directory
            to_fs.create_dir(new if folder else new.rsplit("/", 1)[0], recursive=True)
            pafs.copy_files(old, new, source_filesystem=from_fs, destination_filesystem=to_fs)

    spark.createDataFrame(pairs, "old string, new string").repartition(_tasks(spark, pairs)).foreachPartition(copy)


def repair_period_columns(spark: SparkSession, root: str, months: list[Month] | None = None) -> DataFrame:
    """Rewrite months whose month column is a number of months since 1970-01 as 'YYYY-MM' text.

    Other columns, their order and all rows stay as they are.  Each file is
    written anew row group by row group and takes the old one's place when
    complete; months with a text column, without one, or that can't be read
    aren't touched, so a second run rewrites nothing.  Returns (family,
    period, rewritten).
    """
    lake = LakeFS(spark, root)
    months = month_keys(lake) if months is None else months
    stale = [(r["family"], r["period"]) for r in month_footers(spark, root, months).where(
        "readable and numeric_period").collect()]
    staging = f"_staging/{uuid.uuid4().hex[:12]}"
    ship_package(spark)

    def rewrite(rows: Iterator) -> None:
        fs, base = open_root(root)
        for row in rows:
            month = f"{base}/{month_rel(row['family'], row['period'])}"
            for old in _parts(fs, month):
                new = f"{base}/{staging}/{month_rel(row['family'], row['period'])}{old[len(month):]}"
                fs.create_dir(new.rsplit("/", 1)[0], recursive=True)
                _rewrite_period(fs, old, new)

    if stale:
        keys = spark.createDataFrame(stale, "family string, period string")
        keys.repartition(min(len(stale), 4096)).foreachPartition(rewrite)
        for family, period in stale:
            name = month_rel(family, period)
            if lake.is_dir(name):
                lake.replace_month(f"{staging}/{name}", name)
            else:
                lake.move(f"{staging}/{name}", name)
        lake.delete(staging)
    done = spark.createDataFrame([(f, p, (f, p) in set(stale)) for f, p in months],
                                 "family string, period string, rewritten boolean")
    return done


def _rewrite_period(fs: pafs.FileSystem, old: str, new: str) -> None:
    """Copy one Parquet file with its month column as text."""
    with fs.open_input_file(old) as source, fs.open_output_stream(new) as sink:
        file = pq.ParquetFile(source)
        schema = file.schema_arrow
        at = schema.get_field_index(PERIOD_COLUMN)
        schema = schema.set(at, pa.field(PERIOD_COLUMN, pa.string())).with_metadata(_as_text(schema.metadata))
        with pq.ParquetWriter(sink, schema, compression="zstd") as out:
            for group in range(file.num_row_groups):
                table = file.read_row_group(group)
                column = table.column(at).combine_chunks()
                column = column.storage if isinstance(column, pa.ExtensionArray) else column
                table = table.set_column(at, schema.field(at), month_texts(column))
                out.write_table(table.replace_schema_metadata(schema.metadata), row_group_size=max(1, table.num_rows))


def _as_text(metadata: dict[bytes, bytes] | None) -> dict[bytes, bytes] | None:
    """File metadata in which pandas finds the month column described as text."""
    if not metadata or b"pandas" not in metadata:
        return metadata
    notes = json.loads(metadata[b"pandas"])
    for column in notes.get("columns", []):
        if column.get("field_name") == PERIOD_COLUMN:
            column.update(pandas_type="unicode", numpy_type="object", metadata=None)
    return {**metadata, b"pandas": json.dumps(notes).encode()}
