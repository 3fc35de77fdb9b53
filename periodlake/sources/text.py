"""Delimited text files: dialect, header, lossless check and records.

Everything here works on a piece table ``(path, line_no, content)`` plus the
per-file encodings, so landed CSV files and CSV members unpacked from ZIP
archives go through the same operators.

Records are found without gathering a file in one place: a line continues
the previous record exactly when the number of double quotes before it
(since the header) is odd, and record numbers are running counts of record
starts.  Both are running totals computed per block of lines, so a huge file
is spread over many tasks.  Fields are counted line by line too, so a file is
refused before any of its records is put together: a quote that is never
closed costs no more than other lines.  Only in accepted files are the lines
of a record joined, as the value between the quotes is one cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodlake.functions.csvtext import (
    cells_of,
    column_names,
    pick_delimiter,
    unquoted_fields,
)
from periodlake.functions.joins import bounded_broadcast
from periodlake.session import settle, ship_package, stage
from periodlake.sources.landing import binary_slices, head_lines, runs, sorted_blocks

# Lines of a file that are numbered by one task.
DEFAULT_BLOCK_ROWS = 1 << 16

DIALECT_COLUMNS = ["path", "delimiter", "header_line", "header", "header_fields"]


def dialect_heads(pieces: DataFrame, encodings: DataFrame) -> DataFrame:
    """Delimiter, header line and header of every non-empty text file.

    Columns: path, delimiter, header_line, header, header_fields, plus the
    header's position (h_line_no, h_sub) and has_header (some field among the
    first lines is not empty).
    """
    # At most HEAD_LINES rows per file, staged once so that the branches below
    # read them instead of each scanning the pieces again.
    heads = settle(head_lines(pieces, encodings))
    first = heads.where(F.col("line") == 1).select("path", pick_delimiter(F.col("text")).alias("delimiter"))
    with_d = heads.join(first, "path", "inner").withColumn(
        "__fields", unquoted_fields(F.col("text"), F.col("delimiter"))
    ).withColumn("__n", F.size("__fields"))
    counts = with_d.groupBy("path", "__n").agg(F.count(F.lit(1)).alias("__freq"))
    mode = counts.groupBy("path").agg(
        F.max(F.struct(F.col("__freq"), F.col("__n")))["__n"].alias("__c")
    )
    chosen = (
        with_d.join(mode, "path", "inner")
        .where(F.col("__n") >= F.col("__c"))
        .groupBy("path")
        .agg(F.min(F.struct("line", "line_no", "sub", "__fields", "delimiter")).alias("h"))
    )
    nonempty = with_d.groupBy("path").agg(
        F.bool_or(F.exists("__fields", lambda f: f != "")).alias("has_header")
    )
    return chosen.join(nonempty, "path", "inner").select(
        "path",
        F.col("h.delimiter").alias("delimiter"),
        F.col("h.line").cast("int").alias("header_line"),
        F.col("h.__fields").alias("header"),
        F.size("h.__fields").cast("int").alias("header_fields"),
        F.col("h.line_no").alias("h_line_no"),
        F.col("h.sub").alias("h_sub"),
        "has_header",
    )


def detect_dialects(pieces: DataFrame, encodings: DataFrame) -> DataFrame:
    """Public form of :func:`dialect_heads`: path, delimiter, header_line, header, header_fields."""
    return dialect_heads(pieces, encodings).select(*DIALECT_COLUMNS)


def header_names(dialects: DataFrame) -> DataFrame:
    """One row per header field: position (0-based), raw text and consumer name."""
    named = dialects.select("path", "header", column_names(F.col("header")).alias("__names"))
    return named.select(
        "path",
        F.posexplode(F.arrays_zip(F.col("header").alias("raw"), F.col("__names").alias("name"))).alias(
            "position", "z"
        ),
    ).select("path", F.col("position").cast("int").alias("position"), F.col("z.raw").alias("raw"),
             F.col("z.name").alias("name"))


_LINES = pa.schema([
    ("path", pa.string()), ("block", pa.int64()), ("line_no", pa.int64()), ("sub", pa.int32()), ("text", pa.string()),
    ("odd", pa.bool_()), ("inside", pa.bool_()), ("starts_0", pa.int64()), ("starts_1", pa.int64()),
    ("separators_0", pa.int32()), ("separators_1", pa.int32())])
_LINES_DDL = ("path string, block long, line_no long, sub int, text string, odd boolean, inside boolean, "
              "starts_0 long, starts_1 long, separators_0 int, separators_1 int")
_CODECS = {"utf-8-sig": "utf-8"}


def _plain_lines(data: memoryview, ends: np.ndarray, codec: str) -> pa.Array | None:
    """Texts of neighbouring pieces without a quote that are one terminated line each; None if some piece isn't."""
    raw = bytes(data[ends[0] : ends[-1]])
    if b'"' in raw or raw.count(b"\n") != len(ends) - 1 or (np.diff(ends) == 0).any():
        return None
    if (np.frombuffer(raw, np.uint8)[ends[1:] - ends[0] - 1] != 10).any():
        return None
    lines = str(raw, codec, "replace").split("\n")[:-1]
    return pa.array([line.removesuffix("\r") for line in lines] if b"\r" in raw else lines, pa.string())


def _split_lines(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines below the header from sorted pieces, with running counts within their block.

    ``inside`` says whether the quotes before the line in its block leave one
    open.  ``starts_<c>`` counts the records started up to the line and
    ``separators_<c>`` its delimiters outside quotes if ``c`` quotes (0 or 1)
    are open where the block begins.  Rows without a quote that are one line
    each, as most are, are taken together.
    """
    block, parity, starts = None, 0, [0, 0]
    for batch in pieces:
        ends, data = binary_slices(batch.column("content"))
        offsets, line_nos = ends.tolist(), batch.column("line_no").to_numpy().tolist()
        for first, end in runs(batch, ("path", "block")):
            path, blk, encoding, bom_at, h_line_no, h_sub, delimiter = (
                batch.column(c)[first].as_py() for c in ("path", "block", "encoding", "bom_at", "h_line_no", "h_sub", "delimiter"))
            if (path, blk) != block:
                block, parity, starts = (path, blk), 0, [0, 0]
            codec, rows = _CODECS.get(encoding, encoding), []
            plain = first
            while plain < end and (line_nos[plain] <= h_line_no or line_nos[plain] == bom_at):
                plain += 1
            rest = _plain_lines(data, ends[plain : end + 1], codec) if plain < end else None
            for i in range(first, end if rest is None else plain):
                no, text = line_nos[i], str(data[offsets[i] : offsets[i + 1]], codec, "replace")
                lines = (text.removeprefix("\ufeff") if no == bom_at else text).split("\n")
                last = lines.pop()
                lines = [line.removesuffix("\r") for line in lines]
                if last:  # without a terminator
                    lines.append(last)
                for sub, line in enumerate(lines):
                    if no == h_line_no and sub <= h_sub:
                        continue
                    odd, outside, within = False, line.count(delimiter), 0
                    if '"' in line:
                        parts = line.split('"')
                        odd, within = len(parts) % 2 == 0, sum(p.count(delimiter) for p in parts[1::2])
                        outside -= within
                    starts[parity] += line != ""
                    rows.append((no, sub, line, odd, parity == 1, *starts, *((within, outside) if parity else (outside, within))))
                    parity ^= odd
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), list(_LINES)[2:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.repeat(path, len(rows)), pa.repeat(blk, len(rows)), *columns], schema=_LINES)
            if rest is not None:
                n = len(rest)
                started = np.cumsum(pc.not_equal(rest, "").to_numpy(zero_copy_only=False))
                counts = [pa.array(starts[c] + started * (c == parity), pa.int64()) for c in (0, 1)]
                starts[parity] += int(started[-1])
                found, none = pc.count_substring(rest, delimiter), pa.repeat(pa.scalar(0, pa.int32()), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(path, n), pa.repeat(blk, n), batch.column("line_no").slice(plain, n), none, rest, pa.repeat(False, n),
                     pa.repeat(parity == 1, n), *counts, *((none, found) if parity else (found, none))], schema=_LINES)


def record_lines(
    pieces: DataFrame, encodings: DataFrame, heads: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Lines after each file's header with the record they belong to.

    Columns: path, record_no, line_no, sub, text, whole (the line is a record
    of its own) and separators (its delimiters outside double quotes).  A line
    break inside double quotes continues a record; lines empty after their
    terminator is stripped are skipped; record_no counts from 1 in file order.

    Lines are cut into blocks of ``block_rows`` line numbers.  One pass over
    each block computes, for both possible quote parities carried into the
    block, which lines start a record and the running count of records; a
    tiny per-block table then fixes the real carry and the record offset of
    each block.  So a file of any size is numbered by many tasks, with one
    shuffle of its lines, and the lines are written once for all who read them.
    """
    ship_package(pieces.sparkSession)
    files = encodings.select("path", "encoding", F.when(F.col("has_bom"), F.col("first_line_no")).alias("bom_at")).join(
        heads.select("path", "h_line_no", "h_sub", "delimiter"), "path")
    below = pieces.join(bounded_broadcast(settle(files)), "path").where(F.col("line_no") >= F.col("h_line_no"))
    keyed = below.select("*", F.floor(F.col("line_no") / F.lit(block_rows)).alias("block"))
    lines = stage(sorted_blocks(keyed).mapInArrow(_split_lines, _LINES_DDL), "lines")

    blocks = lines.groupBy("path", "block").agg(
        (F.count_if("odd") % 2).alias("__q"), F.max("starts_0").alias("__c0"), F.max("starts_1").alias("__c1"))
    per_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__open", F.coalesce(F.sum("__q").over(per_file), F.lit(0)) % 2 == 1)
    own = F.when(F.col("__open"), F.col("__c1")).otherwise(F.col("__c0"))
    blocks = settle(blocks.select("path", "block", "__open", F.coalesce(F.sum(own).over(per_file), F.lit(0)).alias("__offset")))

    carried = F.col("__open")
    start = F.col("inside") == carried
    whole = start & ~F.col("odd")
    return lines.join(bounded_broadcast(blocks), ["path", "block"]).where(~whole | (F.col("text") != "")).select(
        "path",
        (F.col("__offset") + F.when(carried, F.col("starts_1")).otherwise(F.col("starts_0"))).alias("record_no"),
        "line_no", "sub", "text", whole.alias("whole"),
        F.when(carried, F.col("separators_1")).otherwise(F.col("separators_0")).alias("separators"))


def record_texts(lines: DataFrame) -> DataFrame:
    """Logical records (path, record_no, text) from their lines; a line break inside quotes is kept as one LF."""
    spanning = (
        lines.where(~F.col("whole"))
        .groupBy("path", "record_no")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "sub", "text"))).alias("__parts"))
        .select("path", "record_no", F.array_join(F.transform("__parts", lambda p: p["text"]), "\n").alias("text"))
    )
    return lines.where("whole").select("path", "record_no", "text").unionByName(spanning)


def lossless_verdicts(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Per file: records, max_fields, lossless and reason (see :func:`check_lossless`)."""
    counted = lines.where("whole").select("path", (F.col("separators") + 1).alias("__n")).unionByName(
        lines.where(~F.col("whole")).groupBy("path", "record_no").agg((F.sum("separators") + 1).cast("int").alias("__n"))
        .select("path", "__n"))
    per_file = counted.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("__n").alias("max_fields"),
        F.bool_and(F.col("__n") == 1).alias("__all_single"),
    )
    joined = heads.select("path", "header_fields").join(per_file, "path", "left")
    records_n = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    extra = F.coalesce(F.col("max_fields") > F.col("header_fields"), F.lit(False))
    single = (F.col("header_fields") > 1) & (records_n > 0) & F.coalesce(F.col("__all_single"), F.lit(False))
    reason = F.when(extra, F.lit("extra_fields")).when(single, F.lit("single_field"))
    return joined.select(
        "path",
        "header_fields",
        records_n.alias("records"),
        F.col("max_fields").cast("int").alias("max_fields"),
        reason.isNull().alias("lossless"),
        reason.alias("reason"),
    )


def check_lossless(pieces: DataFrame, encodings: DataFrame) -> DataFrame:
    """Refuse files that would lose fields: records wider than the header, or a
    multi-field header over records that all have one field.

    Columns: path, header_fields, records, max_fields, lossless, reason.
    """
    heads = dialect_heads(pieces, encodings)
    return lossless_verdicts(record_lines(pieces, encodings, heads), heads)


def read_records(
    pieces: DataFrame, encodings: DataFrame, accepted_only: bool = True, require_header: bool = False
) -> DataFrame:
    """Records of text files as exactly header_fields text cells.

    Columns: path, record_no, cells.  Empty fields (quoted or not) are null, a
    missing trailing field is null, nothing is trimmed or normalised.  With
    ``accepted_only`` only lossless files are read; ``require_header`` also
    drops files whose leading lines hold no non-empty field.
    """
    heads = dialect_heads(pieces, encodings)
    lines = record_lines(pieces, encodings, heads)
    files = heads
    if accepted_only:
        verdicts = lossless_verdicts(lines, heads).where("lossless").select("path")
        files = heads.join(verdicts, "path", "left_semi")
    if require_header:
        files = files.where("has_header")
    return record_texts(lines.join(files.select("path"), "path", "left_semi")).join(files.select("path", "delimiter", "header_fields"), "path", "inner").select(
        "path",
        "record_no",
        cells_of(F.col("text"), F.col("delimiter"), F.col("header_fields")).alias("cells"),
    )

