"""One view of the landing area: what each landed file is and how to read it.

:class:`Landing` ties together the listing, the byte pieces and the derived
per-file facts, so each operator asks for what it needs and Spark plans only
that.  Everything stays lazy; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodlake.constants import HEAD_LINES
from periodlake.functions.joins import bounded_broadcast
from periodlake.session import settle
from periodlake.sources import containers, text
from periodlake.sources.landing import (
    encoding_of,
    file_facts,
    fingerprint_sources,
    listed_pieces,
    piece_facts,
)


def _text_encodings(facts: DataFrame) -> DataFrame:
    """Per-file decoding facts that the text operators need."""
    return facts.select(
        "path",
        encoding_of(F.col("utf8_ok"), F.col("cp1252_ok")).alias("encoding"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        "first_line_no",
    )


@dataclass
class Landing:
    """The landing listing ``(path, ...)`` and its pieces ``(path, line_no, content)``."""

    source_files: DataFrame
    source_lines: DataFrame

    @cached_property
    def pieces(self) -> DataFrame:
        return listed_pieces(self.source_files, self.source_lines)

    @cached_property
    def facts(self) -> DataFrame:
        return settle(file_facts(self.source_files, self.source_lines))

    def only(self, paths: DataFrame) -> Landing:
        """This landing limited to ``paths``; views that are there already are kept for them, not derived again."""
        part = Landing(self.source_files.join(paths.select("path"), "path", "left_semi"), self.source_lines)
        derived = {k: v for k, v in vars(self).items() if k not in vars(part) and k not in ("pieces", "text_pieces")}
        if derived:
            chosen = bounded_broadcast(settle(paths.select("path").distinct()))
            vars(part).update({k: v.join(chosen, "path", "left_semi") for k, v in derived.items()})
        return part

    def fingerprints(self, paths: DataFrame | None = None) -> DataFrame:
        return fingerprint_sources(self.source_files, self.source_lines, paths)

    # --- containers ---------------------------------------------------------
    @cached_property
    def containers(self) -> DataFrame:
        """Member listings, sheet rows and unpacked CSV members of every ZIP-signature file.

        One pass unpacks each container once; the result is staged because the
        listing, the members and the sheets are all read from it.
        """
        pk = self.facts.where(F.col("kind") == "PK").select("path")
        return settle(containers.scan_containers(self.pieces.join(bounded_broadcast(pk), "path", "left_semi")))

    @cached_property
    def archives(self) -> DataFrame:
        """(path, readable, members) of every file with a ZIP signature."""
        return self.containers.where(F.col("kind") == "listing").select("path", "readable", "members")

    @cached_property
    def detected(self) -> DataFrame:
        """(path, detected): EMPTY, XLSX, ZIP, XLS or CSV, from the bytes alone."""
        arch = self.archives.select("path", containers.is_workbook(F.col("members")).alias("__wb"))
        joined = self.facts.select("path", "kind").join(arch, "path", "left")
        detected = (
            F.when(F.col("kind") == "PK", F.when(F.coalesce("__wb", F.lit(False)), "XLSX").otherwise("ZIP"))
            .otherwise(F.col("kind"))
        )
        return settle(joined.select("path", detected.alias("detected")))

    # --- text files ---------------------------------------------------------
    @cached_property
    def text_paths(self) -> DataFrame:
        return self.facts.where(F.col("kind") == "CSV").select("path")

    @cached_property
    def text_pieces(self) -> DataFrame:
        return self.pieces.join(bounded_broadcast(self.text_paths), "path", "left_semi")

    @cached_property
    def text_encodings(self) -> DataFrame:
        return settle(_text_encodings(self.facts.where(F.col("kind") == "CSV")))

    @cached_property
    def heads(self) -> DataFrame:
        return settle(text.dialect_heads(self.text_pieces, self.text_encodings))

    @cached_property
    def lines(self) -> DataFrame:
        return text.record_lines(self.text_pieces, self.text_encodings, self.heads)

    @cached_property
    def lossless(self) -> DataFrame:
        return settle(text.lossless_verdicts(self.lines, self.heads))

    def text_cells(self, require_header: bool = False) -> DataFrame:
        """(path, record_no, cells) of lossless text files."""
        files = self.heads.join(self.lossless.where("lossless").select("path"), "path", "left_semi")
        if require_header:
            files = files.where("has_header")
        files = bounded_broadcast(settle(files.select("path", "delimiter", "header_fields")))
        records = text.record_texts(self.lines.join(files.select("path"), "path", "left_semi"))
        return records.join(files, "path", "inner").select(
            "path",
            "record_no",
            text.cells_of(F.col("text"), F.col("delimiter"), F.col("header_fields")).alias("cells"),
        )

    # --- archives holding one CSV -------------------------------------------
    @cached_property
    def archive_status(self) -> DataFrame:
        """(path, members, tabular, accepted, member) for archives that are not workbooks."""
        zips = self.archives.where(~containers.is_workbook(F.col("members")))
        tab = containers.tabular_members(F.col("members"))
        return settle(
            zips.select(
                "path",
                "members",
                F.size(tab).alias("tabular"),
                (F.size(tab) == 1).alias("accepted"),
                F.when(F.size(tab) == 1, tab[0]).alias("member"),
            )
        )

    @cached_property
    def member_pieces(self) -> DataFrame:
        return self.containers.where(F.col("kind") == "member").select("path", "member", "line_no", "content")

    @cached_property
    def member_facts(self) -> DataFrame:
        """Piece facts of each accepted archive's member (keyed by archive path)."""
        facts = piece_facts(self.member_pieces.select("path", "line_no", "content"))
        return settle(facts.withColumn("has_bom", F.substring("head", 1, 3) == F.lit(b"\xef\xbb\xbf")))

    @cached_property
    def member_encodings(self) -> DataFrame:
        return _text_encodings(self.member_facts)

    @cached_property
    def member_heads(self) -> DataFrame:
        return settle(
            text.dialect_heads(self.member_pieces.select("path", "line_no", "content"), self.member_encodings)
        )

    @cached_property
    def member_lines(self) -> DataFrame:
        return text.record_lines(
            self.member_pieces.select("path", "line_no", "content"), self.member_encodings, self.member_heads
        )

    @cached_property
    def member_lossless(self) -> DataFrame:
        return settle(text.lossless_verdicts(self.member_lines, self.member_heads))

    def member_cells(self, require_header: bool = False) -> DataFrame:
        files = self.member_heads.join(self.member_lossless.where("lossless").select("path"), "path", "left_semi")
        if require_header:
            files = files.where("has_header")
        members = self.archive_status.select("path", "member")
        files = bounded_broadcast(
            settle(files.select("path", "delimiter", "header_fields").join(members, "path", "inner"))
        )
        return (
            text.record_texts(self.member_lines.join(files.select("path"), "path", "left_semi")).join(files, "path", "inner")
            .select(
                "path",
                "member",
                "record_no",
                text.cells_of(F.col("text"), F.col("delimiter"), F.col("header_fields")).alias("cells"),
            )
        )

    # --- workbooks ----------------------------------------------------------
    @cached_property
    def workbook_rows(self) -> DataFrame:
        """Stored rows of first sheets; ``width`` is the position of the last cell that isn't empty."""
        rows = self.containers.where(F.col("kind") == "sheet").select("path", "row_order", "row_no", "cells")
        filled = F.transform("cells", lambda c, i: F.when(F.coalesce(c, F.lit("")) != "", i + 1).otherwise(0))
        return rows.withColumn("width", F.coalesce(F.array_max(filled), F.lit(0)))

    @cached_property
    def workbook_heads(self) -> DataFrame:
        """(path, header_row, header_order, width, header) of every workbook with a filled cell near its top.

        The header is the first row that is more than half as wide as the
        widest of the first ones, so banner rows are skipped.  It has a field
        for each column that it or a later row fills.
        """
        first = self.workbook_rows.withColumn(
            "__rn", F.row_number().over(Window.partitionBy("path").orderBy("row_order"))).where(F.col("__rn") <= HEAD_LINES)
        widest = first.groupBy("path").agg(F.max("width").alias("__widest"))
        header = first.join(widest, "path").where(2 * F.col("width") > F.col("__widest")).groupBy("path").agg(
            F.min_by(F.struct("row_no", "row_order", "cells"), "row_order").alias("h"))
        below = self.workbook_rows.join(header, "path").where(F.col("row_order") >= F.col("h.row_order"))
        return settle(below.groupBy("path").agg(F.max("width").alias("width"), F.any_value("h").alias("h")).select(
            "path",
            F.col("h.row_no").cast("int").alias("header_row"),
            F.col("h.row_order").alias("header_order"),
            F.col("width").cast("int").alias("width"),
            _cells(F.col("h.cells"), F.col("width")).alias("header"),
        ))

    def workbook_cells(self) -> DataFrame:
        """(path, header_row, row_no, cells) of the sheet rows below each header that have a filled cell."""
        rows = self.workbook_rows.where("width > 0").drop("width").join(self.workbook_heads, "path", "inner").where(
            F.col("row_order") > F.col("header_order"))
        return rows.select("path", "header_row", "row_no", _cells(F.col("cells"), F.col("width")).alias("cells"))


def _cells(cells: Column, width: Column) -> Column:
    """Exactly ``width`` cells, missing ones null."""
    return F.transform(F.sequence(F.lit(1), width), lambda i: F.try_element_at(cells, i))
