"""Jobs that convert and publish months: sample, push, forced republish, audits.

State lives in three tables that every job reads and returns updated:
the manifest (what is published), the build index (what was converted) and
the lake listing ``(root, path, size)`` of both roots.  A job writes month
data first, then logs the index or manifest records that claim it, so a stop
at any point leaves no claimed month without its data.  The roots hold all
of it: :func:`state_on_disk` goes on from there in a new process.

The driver handles only per-month metadata (one row per month: column
names, paths, sizes); records are read, converted and written by Spark.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodlake.constants import BATCH_MAX_BYTES, BATCH_MAX_FILES, REASON_UNCHANGED
from periodlake.functions.csvtext import column_names
from periodlake.functions.joins import bounded_broadcast
from periodlake.operators import contents, planning, reports, upkeep
from periodlake.plans.deployment import Deployment, build_stats, convertible_files, file_verdicts, month_columns
from periodlake.session import settle, work_folder
from periodlake.sources import lake as lk
from periodlake.sources.catalog import select_scope
from periodlake.sources.control import (
    BUILD_COLUMNS,
    BUILD_SCHEMA,
    MANIFEST_COLUMNS,
    MANIFEST_SCHEMA,
    manifest_entry_json,
    month_path,
    require_valid_manifest,
)
from periodlake.sources.files import LakeFS, list_lake
from periodlake.sources.ledger import BUILD_DOCUMENT, MANIFEST_DOCUMENT, WITHDRAWN_DOCUMENT, Ledger


LOG = logging.getLogger(__name__)

# Months whose files are moved at the same time, and months that are copied before the first of them is claimed.
MOVES_AT_ONCE = 16
COPIES_AT_ONCE = 2_000


@dataclass(frozen=True)
class LakeState:
    """Manifest, build index and lake listing as one consistent state."""

    manifest: DataFrame
    build_index: DataFrame
    lake_files: DataFrame


@dataclass(frozen=True)
class Roots:
    """Where builds and published months are written."""

    build: str
    dest: str


def initial_state(d: Deployment) -> LakeState:
    return LakeState(d.manifest, d.build_index, d.tables.lake_files.select("root", "path", "size"))


def state_on_disk(spark: SparkSession, roots: Roots) -> LakeState:
    """Manifest, build index and listing as the two roots hold them.

    A malformed manifest raises; a missing one is an empty lake.  A missing or
    unreadable build index only means that months are converted again.
    """
    manifest = Ledger(spark, roots.dest, MANIFEST_DOCUMENT).read()
    index = Ledger(spark, roots.build, BUILD_DOCUMENT).read()
    return LakeState(manifest, index, settle(list_lake(spark, {"dest": roots.dest, "build": roots.build})))


def fresh_roots(spark: SparkSession, name: str) -> Roots:
    base = work_folder(spark, name)
    return Roots(build=f"{base}/build", dest=f"{base}/dest")


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0).isoformat()


# --- source records ------------------------------------------------------------

def source_records(d: Deployment) -> DataFrame:
    """(path, record_no, cells) of every convertible landed file, whatever its format."""
    L = d.landing
    csv = L.text_cells(require_header=True)
    zips = L.member_cells(require_header=True).select("path", "record_no", "cells")
    wb = L.workbook_cells()
    wb = wb.withColumn(
        "record_no", F.row_number().over(Window.partitionBy("path").orderBy("row_no")).cast("long")
    ).select("path", "record_no", "cells")
    return csv.unionByName(zips).unionByName(wb)


# --- conversion ------------------------------------------------------------------

FAILURE_TEXT = {
    "empty": "empty file",
    "legacy_xls": "legacy XLS workbook cannot be converted",
    "archive_members": "archive does not hold exactly one CSV member",
    "no_header": "no header found",
    "extra_fields": "records have more fields than the header",
    "single_field": "header and records use different delimiters",
}


def _failure_reasons(d: Deployment) -> DataFrame:
    """(path, error) for landed files that do not convert."""
    verdicts = file_verdicts(d)
    text = F.create_map(*[x for k, v in FAILURE_TEXT.items() for x in (F.lit(k), F.lit(v))])
    return verdicts.where(F.col("verdict") != "ok").select(
        "path", F.coalesce(F.element_at(text, F.col("verdict")), F.col("verdict")).alias("error")
    )


def _write_months(
    spark: SparkSession,
    todo: list[dict],
    records_of: Callable[[list[str]], DataFrame],
    build_root: str,
    written: Callable[[list[dict]], None],
) -> list[dict]:
    """Write months; returns those that failed, with their error.

    Each dict has family, period, path, names, rows.  ``records_of`` gives
    (path, record_no, cells) of the files named.  ``written`` is called with
    months as soon as their data is in place.  If the months can't be written
    together, or their records can't be derived, they are tried in halves, so
    that one bad month doesn't stop the others.
    """
    lake = LakeFS(spark, build_root)
    run = f"_staging/{uuid.uuid4().hex[:12]}"

    def attempt(months: list[dict], tag: str) -> list[dict]:
        staging = f"{run}/{tag}"
        try:
            sizes = lk.write_records(records_of([m["path"] for m in months]), months, lake.path(staging))
        except Exception as error:  # whatever stops a write is that month's outcome
            if len(months) == 1:
                months[0]["error"] = f"write failed: {str(error).strip()}"
                return months
            half = len(months) // 2
            return [m for n, part in enumerate((months[:half], months[half:])) for m in attempt(part, f"{tag}-{n}")]

        def place(m: dict) -> None:
            name = lk.month_rel(m["family"], m["period"])
            try:
                m["parquet_bytes"] = sizes[m["family"], m["period"]]
                lake.replace_month(f"{staging}/{name}", name)
            except (KeyError, OSError) as error:
                m["error"] = f"write failed: {error!r}"

        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(place, months))
        if done := [m for m in months if "error" not in m]:
            written(done)
        return [m for m in months if "error" in m]

    failed = attempt(todo, "all")
    if lake.exists(run):
        lake.delete(run)
    return failed


def convert_months(
    d: Deployment,
    state: LakeState,
    roots: Roots,
    uploads: DataFrame,
    force: bool = False,
    need_files: bool = False,
) -> tuple[DataFrame, LakeState]:
    """Convert the given months into the build root, reusing valid builds unless forced.

    ``uploads`` has (family, period) of the months to convert.  Returns one
    outcome row per month (family, period, reused, rows, columns,
    parquet_bytes, error) and the state with the new builds indexed.  A month
    that is not landed or does not convert gets an error and nothing is
    written under its name; the others proceed.

    The listing decides which builds are valid.  With ``need_files``, as for
    publishing, a listed build whose file is absent from the build root is
    converted again from its source, or fails like any other month.
    """
    spark = d.spark
    months = uploads.select("family", "period").distinct().join(d.month_digests, ["family", "period"], "left")
    reusable = planning.reusable_builds(d.month_digests, state.build_index, state.lake_files, d.recipe)
    if force:
        reusable = reusable.withColumn("reusable", F.lit(False))
    if need_files:
        present = spark.createDataFrame(lk.month_keys(LakeFS(spark, roots.build)), "family string, period string")
        reusable = reusable.join(present.withColumn("__file", F.lit(True)), ["family", "period"], "left")
    else:
        reusable = reusable.withColumn("__file", F.lit(True))
    reusable = reusable.withColumn("ready", F.col("reusable") & F.coalesce("__file", F.lit(False))).drop("__file")
    # Only the files of months that will really be converted are read and
    # parsed: an incremental run costs its changed months, not the landing.
    need = settle(
        months.join(reusable.select("family", "period", "ready"), ["family", "period"], "left")
        .where(~F.coalesce(F.col("ready"), F.lit(False)) & F.col("path").isNotNull())
        .select("path")
        .distinct()
    )
    work = d.restricted_to(need)
    if need.limit(1).count():
        files = convertible_files(work.landing).select(
            "path", "rows", "columns", column_names(F.col("header")).alias("names")
        )
        failures = _failure_reasons(work)
    else:
        files = spark.createDataFrame([], "path string, rows bigint, columns bigint, names array<string>")
        failures = spark.createDataFrame([], "path string, error string")
    joined = settle(
        months.join(reusable, ["family", "period"], "left")
        .join(files, "path", "left")
        .join(failures, "path", "left")
        .join(
            state.build_index.select(
                "family", "period", F.col("rows").alias("__brows"), F.col("columns").alias("__bcols"),
                F.col("parquet_bytes").alias("__bbytes"),
            ),
            ["family", "period"],
            "left",
        )
    )
    # One row per month reaches the driver: the conversion work list.
    todo = [
        r.asDict()
        for r in joined.where(~F.coalesce("ready", F.lit(False)) & F.col("names").isNotNull()
                              & F.coalesce("landed", F.lit(False)))
        .select("family", "period", "path", "names", "rows", "columns", "digest", "url", "resource_id")
        .collect()
    ]
    index = Ledger(spark, roots.build, BUILD_DOCUMENT)
    built: list[dict] = []

    def add_to_index(months: list[dict]) -> None:
        records = [{
            "family": m["family"], "period": m["period"], "source_sha256": m["digest"], "source_url": m["url"],
            "resource_id": m["resource_id"], "rows": m["rows"], "columns": m["columns"],
            "parquet_bytes": m["parquet_bytes"], "conversion": d.recipe, "built_at": _now(),
        } for m in months]
        index.append(records)
        built.extend(records)

    def records_of(paths: list[str]) -> DataFrame:
        """Records of some of the files; for all of them, the views that are there already."""
        if len(paths) == len(todo):
            return source_records(work)
        return source_records(d.restricted_to(spark.createDataFrame([(p,) for p in paths], "path string")))

    failed = _write_months(spark, todo, records_of, roots.build, add_to_index) if todo else []
    records = spark.createDataFrame([tuple(r[c] for c in BUILD_COLUMNS) for r in built], BUILD_SCHEMA)
    builds = settle(upkeep.upsert_manifest(state.build_index, records)) if built else state.build_index
    if built or not index.exists():
        index.fold(builds, only_new=True)  # what other runs have indexed meanwhile stays
    listing = state.lake_files
    if built:
        listing = _with_files(listing, "build", [(lk.month_rel(m["family"], m["period"]), m["parquet_bytes"]) for m in built])
    new_state = replace(state, build_index=builds, lake_files=listing)

    write_errors = spark.createDataFrame(
        [(m["family"], m["period"], m["error"]) for m in failed], "family string, period string, __werr string"
    )
    fresh = records.select("family", "period", F.col("rows").alias("__nrows"), F.col("columns").alias("__ncols"),
                           F.col("parquet_bytes").alias("__nbytes"))
    ready = F.coalesce(F.col("ready"), F.lit(False))
    error = (
        F.when(ready, F.lit(None))
        .when(F.col("landed").isNull(), F.lit("period claimed by several resources or not in the catalog"))
        .when(~F.col("landed"), F.lit("source not downloaded"))
        .when(F.col("__werr").isNotNull(), F.col("__werr"))
        .when(F.col("names").isNull(), F.coalesce(F.col("error"), F.lit("not convertible")))
    )
    outcomes = joined.join(write_errors, ["family", "period"], "left").join(fresh, ["family", "period"], "left")
    outcomes = outcomes.select(
        "family",
        "period",
        (F.coalesce(F.col("reusable"), F.lit(False)) & error.isNull()).alias("reused"),
        F.when(ready, F.col("__brows")).otherwise(F.col("__nrows")).alias("rows"),
        F.when(ready, F.col("__bcols")).otherwise(F.col("__ncols")).alias("columns"),
        F.when(ready, F.col("__bbytes")).otherwise(F.col("__nbytes")).alias("parquet_bytes"),
        error.alias("error"),
    )
    return settle(outcomes), new_state


def _with_files(listing: DataFrame, root: str, files: list[tuple[str, int]]) -> DataFrame:
    """The listing with the given (path, size) files of one root added or replaced."""
    spark = listing.sparkSession
    new = spark.createDataFrame([(root, p, int(s)) for p, s in files], "root string, path string, size bigint")
    kept = listing.join(new.select("root", "path"), ["root", "path"], "left_anti")
    return settle(kept.unionByName(new))


# --- publishing ------------------------------------------------------------------

def _publish_batches(
    d: Deployment,
    state: LakeState,
    roots: Roots,
    entries: DataFrame,
    stop_after_batches: int | None = None,
) -> tuple[LakeState, int, bool]:
    """Copy months to the published lake and claim them batch by batch, each after its data.

    One job copies many batches, aside; their months then take their names.

    ``entries`` are the manifest rows of the months to publish.  Returns the
    new state, the number of committed batches and whether the run stopped
    early.
    """
    spark = d.spark
    dest = LakeFS(spark, roots.dest)
    manifest = Ledger(spark, roots.dest, MANIFEST_DOCUMENT)
    sizes = state.lake_files.where(F.col("root") == "build").groupBy("path").agg(F.max("size").alias("size"))
    files = entries.select("family", "period").withColumn("path", month_path(F.col("family"), F.col("period")))
    files = files.join(sizes, "path", "left").select(
        "family", "period", "path", F.coalesce(F.col("size"), F.lit(0)).alias("size")
    )
    batches = upkeep.assign_batches(files, BATCH_MAX_FILES, BATCH_MAX_BYTES).select("family", "period", "path", "batch")
    # One row per month reaches the driver: the work list with the entries to claim.
    by_batch: dict[tuple, list] = {}
    for r in entries.join(batches, ["family", "period"]).orderBy("family", "period").collect():
        by_batch.setdefault((r["family"], r["batch"]), []).append(r.asDict())

    # A stopped run ends right after a commit, before anything else.
    keys = sorted(by_batch)[:stop_after_batches]
    stopped = stop_after_batches is not None and 0 < stop_after_batches == len(keys)
    runs: list[list[tuple]] = [[]]
    for key in keys:
        if sum(len(by_batch[k]) for k in runs[-1]) >= COPIES_AT_ONCE:
            runs.append([])
        runs[-1].append(key)

    claimed: list[dict] = []
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        for batch_keys in filter(None, runs):
            run = f"_incoming/{uuid.uuid4().hex[:12]}"

            def place(m: dict, run: str = run) -> None:
                dest.replace_month(f"{run}/{m['path']}", m["path"])
                m["parquet_bytes"] = dest.size(m["path"])

            lk.copy_months(spark, roots.build, roots.dest,
                           [(m["path"], f"{run}/{m['path']}") for key in batch_keys for m in by_batch[key]])
            for key in batch_keys:
                list(pool.map(place, by_batch[key]))
                # The batch's data has landed: claim it.
                manifest.append([{c: m[c] for c in MANIFEST_COLUMNS} for m in by_batch[key]])
                claimed += by_batch[key]
            dest.delete(run)
    if claimed:
        rows = spark.createDataFrame([tuple(m[c] for c in MANIFEST_COLUMNS) for m in claimed], MANIFEST_SCHEMA)
        state = replace(
            state, manifest=settle(upkeep.upsert_manifest(state.manifest, rows)),
            lake_files=_with_files(state.lake_files, "dest", [(m["path"], m["parquet_bytes"]) for m in claimed]))
    return state, len(keys), stopped


@dataclass(frozen=True)
class RunResult:
    outcomes: DataFrame
    state: LakeState
    status: str
    summary: DataFrame


def _still_withdrawn(d: Deployment, dest_root: str) -> DataFrame:
    """(family, period) of withdrawn months for which no other bytes have landed since."""
    noted = Ledger(d.spark, dest_root, WITHDRAWN_DOCUMENT)
    if not noted.exists():
        return d.spark.createDataFrame([], "family string, period string")
    return noted.read().select("family", "period", "source_sha256").join(
        d.month_digests.select("family", "period", "digest"), ["family", "period"], "left"
    ).where(F.coalesce("digest", "source_sha256") == F.col("source_sha256")).select("family", "period")


def publish_push(
    d: Deployment,
    state: LakeState,
    roots: Roots,
    force: bool = False,
    reconcile: bool = True,
    families: list[str] | None = None,
    periods: list[str] | None = None,
    limit: int | None = None,
    stop_after_batches: int | None = None,
    requested_periods: list[str] | None = None,
) -> RunResult:
    """Incremental publish: adopt orphans, convert changed months, publish them, then the manifest.

    ``families`` and ``periods`` restrict the run, adoption included, and
    ``limit`` ends its plan with that upload in order of family and period.
    Requested periods that no family in scope has make the run fail, although
    the plan is still published.  ``requested_periods`` names them where they
    aren't ``periods``.

    Outcome columns: family, period, upload, reason, reused, adopted, error,
    note, parquet_bytes.  A second push over the same inputs uploads nothing.
    """
    spark = d.spark
    require_valid_manifest(state.manifest.select("family", "period"))
    document = Ledger(spark, roots.dest, MANIFEST_DOCUMENT)
    manifest = state.manifest
    adopted = spark.createDataFrame([], MANIFEST_SCHEMA)
    withdrawn = _still_withdrawn(d, roots.dest)
    if reconcile:
        orphans = select_scope(upkeep.find_orphans(state.lake_files, d.families, manifest), families, periods)
        orphans = orphans.join(withdrawn, ["family", "period"], "left_anti")
        adopted = settle(upkeep.adopt_orphans(orphans, d.single_months, d.tables.digest_registry, d.fingerprint,
                                              d.recipe))
        if adopted.limit(1).count():
            manifest = settle(upkeep.upsert_manifest(manifest, adopted))
    # Adopted entries are persisted before anything is planned, and so is a manifest that came from a table.
    # Entries that another run has claimed meanwhile stay.
    if manifest is not state.manifest or not document.exists():
        document.fold(adopted if document.exists() else manifest, only_new=True)
    state = replace(state, manifest=manifest)

    plan = planning.plan_changes(d.month_digests, manifest, d.recipe, force)
    collisions = reports.period_collisions(d.catalog).select(
        "family", "period", F.lit(True).alias("upload"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("digest"),
    )
    plan = select_scope(plan.unionByName(collisions), families, periods)
    plan = settle(plan.join(withdrawn, ["family", "period"], "left_anti"))
    plan = planning.limit_plan(plan, limit)

    reusable = planning.reusable_builds(d.month_digests, state.build_index, state.lake_files, d.recipe)
    reusable = settle(reusable.join(plan.select("family", "period"), ["family", "period"], "left_semi"))
    converted, state = convert_months(d, state, roots, plan.where("upload"), force=force, need_files=True)
    ok = converted.where(F.col("error").isNull())

    # Manifest rows of the months to publish: fresh builds and reused ones alike.
    publish = settle(
        state.build_index.join(ok.select("family", "period"), ["family", "period"], "left_semi").select(
            *[c for c in MANIFEST_COLUMNS if c != "adopted"], F.lit(False).alias("adopted")
        )
    )
    baseline = upkeep.upsert_manifest(manifest, publish)
    notes = upkeep.column_drift(publish.select("family", "period", "columns"), baseline).select(
        "family", "period", "note"
    )
    state, committed, stopped = _publish_batches(d, state, roots, publish, stop_after_batches)
    if committed and not stopped:
        document.fold()

    outcomes = (
        plan.join(converted, ["family", "period"], "left")
        .join(adopted.select("family", "period", F.lit(True).alias("__adopted")), ["family", "period"], "left")
        .join(notes, ["family", "period"], "left")
        .join(state.build_index.select("family", "period", F.col("parquet_bytes").alias("__built_bytes")),
              ["family", "period"], "left")
        .select(
            "family",
            "period",
            "upload",
            "reason",
            F.coalesce(F.col("reused"), F.lit(False)).alias("reused"),
            F.coalesce(F.col("__adopted"), F.lit(False)).alias("adopted"),
            F.when(F.col("upload"), F.col("error")).alias("error"),
            "note",
            F.when(F.col("upload"), F.col("parquet_bytes")).otherwise(F.col("__built_bytes")).alias("parquet_bytes"),
        )
    )
    outcomes = settle(outcomes)
    requested = requested_periods if requested_periods is not None else periods or []
    unmatched = planning.unmatched_periods(requested, select_scope(d.catalog, families))
    summary = reports.summarize_run(outcomes, unmatched, reusable)
    status = "interrupted" if stopped else summary.first()["status"]
    return RunResult(outcomes, state, status, summary)


def publish_sample(
    d: Deployment,
    state: LakeState,
    roots: Roots,
    force: bool = False,
    families: list[str] | None = None,
    periods: list[str] | None = None,
    limit: int | None = None,
) -> RunResult:
    """Local sample run: convert and index landed months lacking a valid build; publish nothing.

    ``families``, ``periods`` and ``limit`` restrict it as they do a push.
    """
    reusable = planning.reusable_builds(d.month_digests, state.build_index, state.lake_files, d.recipe)
    plan = settle(select_scope(planning.plan_sample(d.month_digests, reusable, force), families, periods))
    plan = planning.limit_plan(plan, limit)
    converted, state = convert_months(d, state, roots, plan.where("upload"), force=force)
    outcomes = plan.join(converted, ["family", "period"], "left").select(
        "family",
        "period",
        "upload",
        "reason",
        F.when(F.col("upload") & F.col("error").isNull(), F.col("rows")).alias("rows"),
        F.when(F.col("upload") & F.col("error").isNull(), F.col("columns")).alias("columns"),
        F.when(F.col("upload"), F.col("error")).alias("error"),
    )
    outcomes = settle(outcomes)
    unmatched = planning.unmatched_periods(periods or [], select_scope(d.catalog, families))
    summary = reports.summarize_run(
        outcomes.select("upload", "error", F.lit(None).cast("string").alias("note"),
                        F.lit(False).alias("adopted"), F.lit(False).alias("reused"),
                        F.lit(None).cast("long").alias("parquet_bytes"), "family", "period"),
        unmatched,
    )
    return RunResult(outcomes, state, summary.first()["status"], summary)


# --- audits ------------------------------------------------------------------------

def audit_published(spark: SparkSession, manifest: DataFrame, dest_root: str) -> DataFrame:
    """Consumer-side audit of every claimed or published month under ``dest_root``.

    Files are read on the executors, of each only the footer and the month
    column.  A file that can't be read counts as absent and doesn't stop the
    audit of the others.
    """
    months = lk.month_keys(LakeFS(spark, dest_root))
    facts = lk.month_footers(spark, dest_root, months, values=True).where("readable").drop("readable")
    claimed = manifest.select("family", "period", F.col("rows").alias("__claimed_rows"), F.lit(True).alias("__claimed"))
    j = claimed.join(facts.withColumn("__present", F.lit(True)), ["family", "period"], "full")
    present = F.coalesce("__present", F.lit(False))
    period_ok = F.when(F.col("rows") == 0, F.lit(True)).otherwise(
        ~F.col("numeric_period")
        & (F.col("no_period") == 0)
        & F.col("first_period").eqNullSafe(F.col("period"))
        & F.col("last_period").eqNullSafe(F.col("period"))
        & F.col("period").rlike(r"^\d{4}-\d{2}$")
    )
    return j.select(
        "family",
        "period",
        F.coalesce("__claimed", F.lit(False)).alias("claimed"),
        present.alias("present"),
        F.when(present, F.col("all_text")).alias("all_text"),
        F.when(present, period_ok).alias("period_ok"),
        F.when(present, F.col("rows")).alias("rows_read"),
        F.when(present & F.col("__claimed_rows").isNotNull(), F.col("rows") == F.col("__claimed_rows")).alias("rows_match"),
    )


def text_roundtrip_check(d: Deployment, outcomes: DataFrame, dest_root: str) -> DataFrame:
    """Cells where a published month differs from its source records (none when lossless).

    Compares each converted month's published rows with the source records by
    record number and column; a differing row count gives one row with
    column '*'.
    """
    spark = d.spark
    converted = [
        (r["family"], r["period"])
        for r in outcomes.where(F.col("upload") & F.col("error").isNull() & ~F.col("reused"))
        .select("family", "period").collect()
    ]
    lake_rows = lk.lake_records(spark, dest_root, converted)
    keys = spark.createDataFrame(converted, "family string, period string")
    paths = d.month_digests.join(keys, ["family", "period"], "left_semi").select("path")
    src = (
        source_records(d.restricted_to(paths))
        .join(d.month_digests.select("family", "period", "path"), "path", "inner")
        .join(keys, ["family", "period"], "left_semi")
        .select("family", "period", "record_no", F.col("cells").alias("__src"))
    )
    j = src.join(lake_rows, ["family", "period", "record_no"], "full")
    cells = j.where(F.col("__src").isNotNull() & F.col("values").isNotNull()).select(
        "family", "period", "record_no",
        F.posexplode(F.arrays_zip(F.col("names").alias("n"), F.col("__src").alias("s"), F.col("values").alias("v")))
        .alias("i", "z"),
    ).where(~F.col("z.s").eqNullSafe(F.col("z.v"))).select(
        "family", "period", "record_no", F.col("z.n").alias("column"),
        F.col("z.s").alias("source_value"), F.col("z.v").alias("lake_value"),
    )
    src_n = src.groupBy("family", "period").agg(F.count(F.lit(1)).alias("__sn"))
    lake_n = lake_rows.groupBy("family", "period").agg(F.count(F.lit(1)).alias("__ln"))
    counts = keys.join(src_n, ["family", "period"], "left").join(lake_n, ["family", "period"], "left")
    count_rows = counts.where(~F.coalesce(F.col("__sn"), F.lit(0)).eqNullSafe(F.coalesce(F.col("__ln"), F.lit(0)))).select(
        "family", "period", F.lit(None).cast("long").alias("record_no"), F.lit("*").alias("column"),
        F.coalesce(F.col("__sn"), F.lit(0)).cast("string").alias("source_value"),
        F.coalesce(F.col("__ln"), F.lit(0)).cast("string").alias("lake_value"),
    )
    return cells.unionByName(count_rows)


# --- job entry points over a folder of input tables ---------------------------------

def month_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Which months need publishing, why, and the rows and columns each converts to."""
    d = Deployment(spark, folder)
    stats = build_stats(d).select("family", "period", "rows", "columns")
    return d.plan().join(stats, ["family", "period"], "left").select(
        "family", "period", "upload", "reason", "rows", "columns"
    )


def run_push(spark: SparkSession, folder: str) -> RunResult:
    d = Deployment(spark, folder)
    return publish_push(d, initial_state(d), fresh_roots(spark, "push"))


def publish_push_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per month of an incremental publish into a fresh lake folder."""
    return run_push(spark, folder).outcomes


def summarize_push(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of an incremental publish."""
    d = Deployment(spark, folder)
    from periodlake.plans.views import REQUEST_EXTRA, REQUEST_FIRST, REQUEST_LAST

    requested = [r["period"] for r in planning.month_range(spark, REQUEST_FIRST, REQUEST_LAST).collect()]
    result = publish_push(d, initial_state(d), fresh_roots(spark, "push"),
                          requested_periods=requested + [REQUEST_EXTRA])
    return result.summary


def publish_sample_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    return publish_sample(d, initial_state(d), fresh_roots(spark, "sample")).outcomes


def convert_months_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every month the plan uploads into a fresh build root."""
    d = Deployment(spark, folder)
    state = initial_state(d)
    out, _ = convert_months(d, state, fresh_roots(spark, "convert"), d.plan().where("upload"))
    return out


def write_months_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every convertible landed month into a fresh build root; one row per written month."""
    d = Deployment(spark, folder)
    roots = fresh_roots(spark, "write")
    stats = build_stats(d)
    keys = stats.select("family", "period")
    empty_index = spark.createDataFrame([], BUILD_SCHEMA)
    state = LakeState(d.manifest, empty_index, spark.createDataFrame([], "root string, path string, size bigint"))
    out, _ = convert_months(d, state, roots, keys, force=True)
    return out.where(F.col("error").isNull()).select(
        "family", "period", month_path(F.col("family"), F.col("period")).alias("path"), "rows", "columns"
    )


def landed_months(d: Deployment) -> tuple[DataFrame, DataFrame]:
    """Records (family, period, values) of all convertible months, and the column names of each month."""
    names = month_columns(d)
    records = source_records(d).join(names.select("path", "family", "period"), "path").select(
        "family", "period", F.col("cells").alias("values"))
    return records, names


def benefit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number and exact value of benefits by month, state and benefit type."""
    return contents.totals(*landed_months(Deployment(spark, folder)), ("uf", "cod_especie"), "vl_beneficio")


def conversion_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bytes a second of converting all months anew, by number of digits of the source's length.

    The classes are converted one after the other, each from its source bytes
    to written months, so the times don't overlap.  Before, the source bytes
    are parted by class, so that no class reads those of the others.
    """
    d = Deployment(spark, folder)
    sizes = settle(build_stats(d).select("family", "period", "rows").join(
        d.month_digests.select("family", "period", "path"), ["family", "period"]
    ).join(d.landing.facts.select("path", "bytes"), "path").withColumn("size_class", F.length(F.col("bytes").cast("string"))))
    nothing = LakeState(d.manifest, spark.createDataFrame([], BUILD_SCHEMA),
                        spark.createDataFrame([], "root string, path string, size bigint"))
    class_of = sizes.select("path", "size_class").distinct()
    parted = work_folder(spark, "sources-by-size")
    d.source_lines.join(bounded_broadcast(class_of), "path").write.partitionBy("size_class").parquet(parted)
    pieces = spark.read.schema("path string, line_no bigint, content binary, size_class int").parquet(parted)
    seconds = []
    for r in sizes.select("size_class").distinct().orderBy("size_class").collect():
        of_class = F.col("size_class") == r["size_class"]
        months = sizes.where(of_class).select("family", "period")
        started = time.monotonic()
        own = d.restricted_to(sizes.where(of_class), pieces.where(of_class).drop("size_class"))
        convert_months(own, nothing, fresh_roots(spark, "throughput"), months, force=True)
        seconds.append((r["size_class"], time.monotonic() - started))
    classes = sizes.groupBy("size_class").agg(
        F.count(F.lit(1)).alias("months"), F.sum("rows").alias("rows"), F.sum("bytes").alias("source_bytes"))
    return classes.join(spark.createDataFrame(seconds, "size_class int, seconds double"), "size_class").select(
        "size_class", "months", "rows", "source_bytes", "seconds", (F.col("rows") / F.col("seconds")).alias("rows_per_second"),
        (F.col("source_bytes") / F.col("seconds")).alias("bytes_per_second"))


def sample_then_push(spark: SparkSession, folder: str) -> DataFrame:
    """A local sample run, then a push that publishes the sampled builds without converting again."""
    d = Deployment(spark, folder)
    roots = fresh_roots(spark, "sample-push")
    sampled = publish_sample(d, initial_state(d), roots)
    return publish_push(d, sampled.state, roots).outcomes


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a push after its first committed batch, rerun it to completion, then dry-run."""
    d = Deployment(spark, folder)
    roots = fresh_roots(spark, "resume")
    stopped = publish_push(d, initial_state(d), roots, stop_after_batches=1)
    finished = publish_push(d, stopped.state, roots)
    return d.plan(finished.state.manifest)


FORCED_FAMILY = "beneficios_mantidos_cessados"
FORCED_PERIODS = ["2026-06", "2026-07"]


def republish_forced(spark: SparkSession, folder: str) -> DataFrame:
    """Forced republish of two months of one family, even when nothing changed."""
    d = Deployment(spark, folder)
    result = publish_push(d, initial_state(d), fresh_roots(spark, "forced"), force=True, reconcile=False,
                          families=[FORCED_FAMILY], periods=FORCED_PERIODS)
    return result.outcomes.select("family", "period", "upload", "reason", "reused", "error")


SCOPED_FAMILIES = "beneficios_"
SCOPED_PERIODS = [f"2025-{month:02d}" for month in range(1, 13)] + ["2099-01"]
SCOPED_UPLOADS = 5


def publish_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """Directed push: the benefit families' months of one year, up to five uploads."""
    d = Deployment(spark, folder)
    families = [r["family"] for r in d.families.where(F.col("family").startswith(SCOPED_FAMILIES)).collect()]
    result = publish_push(d, initial_state(d), fresh_roots(spark, "scoped"), families=families, periods=SCOPED_PERIODS,
                          limit=SCOPED_UPLOADS)
    return result.outcomes.select("family", "period", "upload", "reason", "reused", "adopted",
                                  F.col("error").isNotNull().alias("failed"))


def reconcile_orphans_push(spark: SparkSession, folder: str) -> DataFrame:
    """Adopt orphans and persist the manifest document; returns the manifest after it.

    Orphans without an obtainable hash are counted in the log.
    """
    d = Deployment(spark, folder)
    roots = fresh_roots(spark, "reconcile")
    orphans = upkeep.find_orphans(d.tables.lake_files, d.families, d.manifest)
    sources = (d.single_months, d.tables.digest_registry, d.fingerprint)
    adopted = upkeep.adopt_orphans(orphans, *sources, d.recipe)
    LOG.warning("%d published months need their source downloaded before they can be adopted",
                upkeep.orphans_needing_download(orphans, *sources).count())
    manifest = settle(upkeep.upsert_manifest(d.manifest, adopted))
    Ledger(spark, roots.dest, MANIFEST_DOCUMENT).fold(manifest)
    return manifest


def write_manifest_document(spark: SparkSession, folder: str) -> DataFrame:
    """Write the manifest table as the JSON document of a fresh root; returns the entries (key, entry_json) read back."""
    d = Deployment(spark, folder)
    document = Ledger(spark, fresh_roots(spark, "manifest").dest, MANIFEST_DOCUMENT)
    document.fold(d.manifest)
    return manifest_entry_json(document.read())


def validate_and_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per landed file; those that are refused are also written to a quarantine list."""
    verdicts = file_verdicts(Deployment(spark, folder))
    verdicts.where("verdict <> 'ok'").write.parquet(f"{work_folder(spark, 'quarantine')}/refused")
    return verdicts


def audit_after_push(spark: SparkSession, folder: str) -> DataFrame:
    """Publish into a fresh lake, then audit it as a consumer would."""
    d = Deployment(spark, folder)
    roots = fresh_roots(spark, "audit")
    result = publish_push(d, initial_state(d), roots)
    return audit_published(spark, result.state.manifest, roots.dest)


def roundtrip_after_push(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    roots = fresh_roots(spark, "roundtrip")
    result = publish_push(d, initial_state(d), roots)
    return text_roundtrip_check(d, result.outcomes, roots.dest)


def manifest_changes_of_push(spark: SparkSession, folder: str) -> DataFrame:
    d = Deployment(spark, folder)
    before = settle(d.manifest)
    result = publish_push(d, initial_state(d), fresh_roots(spark, "changes"))
    return reports.manifest_changes(before, result.state.manifest)


def read_family_after_push(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then read the largest family back as one table."""
    d = Deployment(spark, folder)
    roots = fresh_roots(spark, "family")
    publish_push(d, initial_state(d), roots)
    fam = (
        d.catalog.groupBy("family").count().orderBy(F.desc("count"), "family").first()
    )
    return lk.read_family(spark, roots.dest, fam["family"]) if fam else spark.createDataFrame([], "x string")


def unchanged_after_second_push(spark: SparkSession, folder: str) -> DataFrame:
    """Publish twice; the months that a third run would still upload."""
    d = Deployment(spark, folder)
    roots = fresh_roots(spark, "twice")
    first = publish_push(d, initial_state(d), roots)
    second = publish_push(d, first.state, roots)
    return d.plan(second.state.manifest).where(F.col("reason") != F.lit(REASON_UNCHANGED))
