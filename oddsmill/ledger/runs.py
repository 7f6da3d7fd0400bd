"""The run ledger (one record per run) and related reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmill.functions.times import millis_between
from oddsmill.operators.joins import matching
from oddsmill.operators.merge import first_per_key
from oddsmill.operators.ordered import RunningAggregate, row_count, running
from oddsmill.runtime.scratch import materialize, resolve_output_dir
from oddsmill.sources.feeds import COUNTERS, RUN_LOG
from oddsmill.sources.tables import RUN_LEDGER
from oddsmill.sources.warehouse import Warehouse, replace

# Errors are sorted by the stage order of a full load; errors from other stages come last.
STAGE_ORDER = ("markets", "comments", "price-history")
_PROGRESS_METRIC_COLUMNS = ("elapsed_seconds", "rate", "percent_done", "eta_seconds")


def _is_error() -> Column:
    return (F.col("kind") == "error") & F.col("message").isNotNull()


def _stage_rank() -> Column:
    position = F.nullif(
        F.array_position(F.lit(list(STAGE_ORDER)), F.col("stage")), F.lit(0)
    )
    return F.coalesce(position, F.lit(len(STAGE_ORDER) + 1)).alias("stage_rank")


def _get_distinct_errors(log: DataFrame) -> DataFrame:
    return log.filter(_is_error()).dropDuplicates(["entry_id"])


def select_ledger_entries(log: DataFrame) -> DataFrame:
    """Select the log entries needed for the ledger, deduplicating errors.

    Other entries are not deduplicated because duplicates do not affect first or last values.
    """
    lifecycle_entries = log.filter(F.col("kind").isin("start", "counters", "complete"))
    return lifecycle_entries.union(_get_distinct_errors(log))


def summarize_runs(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `select_ledger_entries` output to one row per started run, adding `extra_aggs`.

    Uses a single aggregation, so it works on both batch and streaming DataFrames.
    """

    def sort_key_for(kind: str, condition: Column | bool = True) -> Column:
        return F.when(
            (F.col("kind") == kind) & condition, F.struct("logged_at", "entry_id")
        )

    def latest_counter(name: str) -> Column:
        count = F.col("counters")[name]
        return F.coalesce(
            F.max_by(count, sort_key_for("counters", count.isNotNull())), F.lit(0)
        )

    runs = entries.groupBy("run_id").agg(
        F.min_by("run_type", sort_key_for("start")).alias("run_type"),
        F.max_by("status", sort_key_for("complete")).alias("status"),
        F.min(sort_key_for("start")["logged_at"]).alias("start_time"),
        F.max(sort_key_for("complete")["logged_at"]).alias("end_time"),
        *(latest_counter(name).alias(name) for name in COUNTERS),
        F.count_if(_is_error()).alias("error_count"),
        *extra_aggs,
    )
    return runs.filter(F.col("start_time").isNotNull()).withColumns(
        {
            "status": F.when(F.col("end_time").isNull(), "running").otherwise(
                F.col("status")
            ),
            "duration_ms": millis_between("start_time", "end_time"),
        }
    )


def build_run_ledger(log: DataFrame) -> DataFrame:
    """Build the ledger from a run log.

    ``errors`` concatenates a run's error messages into one string. It is the only column that
    collects a run's entries into a list, and Spark prunes it when it is not selected.
    """
    error = F.struct(_stage_rank(), "logged_at", "entry_id", "message")
    messages = F.sort_array(F.collect_list(F.when(_is_error(), error)))["message"]
    errors = F.when(F.count_if(_is_error()) > 0, F.array_join(messages, "\n")).alias(
        "errors"
    )
    return summarize_runs(select_ledger_entries(log), errors).select(
        *RUN_LEDGER.columns
    )


def run_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the run log into the ledger table: status, duration, counters and errors per run.

    A run's type and start time come from its first start entry, its status and end time from its
    last complete entry, and each counter from the last entry that sets it. Runs without a start
    entry are ignored.
    """
    ledger = build_run_ledger(RUN_LOG.read(spark, data_dir))
    snapshot = Warehouse(
        spark, resolve_output_dir(spark, output_dir), data_dir
    ).snapshot()
    return snapshot.publish([replace(RUN_LEDGER, ledger)]).read(RUN_LEDGER)


def recent_runs(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """List the most recently started runs and their metrics; unfinished runs report 0 ms."""
    newest_first = [F.desc("start_time"), F.desc("run_id")]
    log = RUN_LOG.read(spark, data_dir)
    start_time = F.min("logged_at").alias("start_time")
    run_starts = log.filter("kind = 'start'").groupBy("run_id").agg(start_time)
    recent_run_ids = run_starts.orderBy(*newest_first).limit(limit).select("run_id")
    ledger = build_run_ledger(log.join(recent_run_ids, "run_id", "left_semi"))
    return ledger.select(
        "run_id",
        F.row_number().over(Window.orderBy(*newest_first)).alias("recency"),
        "run_type",
        "status",
        "start_time",
        F.coalesce("duration_ms", F.lit(0)).alias("duration_ms"),
        *COUNTERS,
        "error_count",
    )


def run_summary(spark: SparkSession, data_dir: str, run_id: int) -> DataFrame:
    """Show the ledger record for one run; the result is empty if the run does not exist."""
    return build_run_ledger(
        RUN_LOG.read(spark, data_dir).filter(F.col("run_id") == run_id)
    )


def run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the errors of all started runs, one per row, numbered in ledger order.

    Use this for runs with too many errors to fit in the ledger's ``errors`` string.
    """
    log = RUN_LOG.read(spark, data_dir)
    matched = matching(
        _get_distinct_errors(log), log.filter("kind = 'start'"), ["run_id"]
    )
    errors = matched.select(
        "run_id", "entry_id", "logged_at", "stage", "message", _stage_rank()
    )
    order_by = ["stage_rank", "logged_at", "entry_id"]
    numbered = running(
        materialize(errors), ["run_id"], order_by, {"error_number": row_count()}
    )
    return numbered.select("run_id", "error_number", "stage", "logged_at", "message")


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run counts, errors and durations by run type and status."""
    ledger = build_run_ledger(RUN_LOG.read(spark, data_dir))
    return ledger.groupBy("run_type", "status").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("error_count") > 0).alias("runs_with_errors"),
        F.sum("error_count").alias("error_total"),
        F.avg("duration_ms").alias("mean_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.max("start_time").alias("last_start"),
    )


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the throughput, percent complete and ETA at each progress entry of each run.

    Elapsed time is measured from the start of the entry's stage, taken as the run's most recent
    preceding start or counters entry. Progress entries preceded by neither are excluded.
    """
    return _compute_progress_metrics(RUN_LOG.read(spark, data_dir)).select(
        "entry_id", "run_id", "stage", *_PROGRESS_METRIC_COLUMNS
    )


def progress_milestones(
    spark: SparkSession, data_dir: str, run_id: int, counter: str
) -> DataFrame:
    """Show a run's first progress entry to reach 0, 25, 50, 75 and 100% of the final `counter`."""
    log = RUN_LOG.read(spark, data_dir).filter(F.col("run_id") == run_id)
    totals = summarize_runs(log.filter("kind IN ('start', 'counters')")).select(
        "run_id", counter
    )
    # Progress is only logged periodically, so a run's window partition is small.
    window = Window.partitionBy("run_id").orderBy("logged_at", "entry_id")
    progress = _compute_progress_metrics(log).withColumn(
        "note_no", F.row_number().over(window).cast("long")
    )
    reached_milestones = (
        progress.join(totals, "run_id")
        .withColumn("milestone", F.explode(F.lit([0, 25, 50, 75, 100])))
        .filter(f"100 * items_done >= milestone * {counter}")
        .select(
            "milestone",
            "note_no",
            "items_done",
            "items_total",
            counter,
            *_PROGRESS_METRIC_COLUMNS,
        )
    )
    return first_per_key(reached_milestones, ["milestone"], ["note_no"])


def _compute_progress_metrics(log: DataFrame) -> DataFrame:
    entries = (
        log.filter(F.col("kind").isin("start", "counters", "progress"))
        .select(
            "entry_id",
            "run_id",
            "logged_at",
            "kind",
            "stage",
            "items_done",
            "items_total",
        )
        .distinct()
    )
    is_progress = F.col("kind") == "progress"
    stage_start = RunningAggregate(F.max, F.when(~is_progress, F.col("logged_at")))
    with_stage_start = running(
        materialize(entries),
        ["run_id"],
        ["logged_at", "entry_id"],
        {"began": stage_start},
    )

    done = F.col("items_done").cast("double")
    total = F.col("items_total")
    elapsed = millis_between("began", "logged_at") / 1000
    rate = F.try_divide(done, elapsed)
    eta = F.when(
        (total > done) & (rate > 0), F.try_divide(total - done, rate)
    ).otherwise(0.0)
    return with_stage_start.filter(is_progress & F.col("began").isNotNull()).select(
        "*",
        elapsed.alias("elapsed_seconds"),
        rate.alias("rate"),
        F.try_divide(100 * done, total).alias("percent_done"),
        F.when(rate.isNotNull() & total.isNotNull(), eta).alias("eta_seconds"),
    )


def run_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the latest progress of each stage of each run, along with the run's status.

    ``fatal_error`` is the error that ended a failed run. ``job_no`` numbers runs by start time.
    """
    log = RUN_LOG.read(spark, data_dir)
    sort_key = F.struct("logged_at", "entry_id")
    fatal_error = F.max_by("message", F.when(F.col("kind") == "complete", sort_key))
    runs = summarize_runs(
        log.filter("kind IN ('start', 'complete')"), fatal_error.alias("fatal_error")
    )
    runs = materialize(
        runs.select("run_id", "run_type", "status", "start_time", "fatal_error")
    )
    stages = (
        log.filter("kind = 'progress'")
        .groupBy("run_id", "stage")
        .agg(
            F.count_distinct("entry_id").alias("progress_notes"),
            F.max_by("items_done", sort_key).alias("items_done"),
            F.max_by("items_total", sort_key).alias("items_total"),
        )
    )
    numbered = running(runs, [], ["start_time", "run_id"], {"job_no": row_count()})
    return numbered.join(stages, "run_id").select(
        F.col("job_no").cast("int"),
        "run_id",
        "stage",
        "run_type",
        "status",
        "fatal_error",
        *stages.columns[2:],
    )
