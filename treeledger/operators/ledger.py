"""Reports and audits over the import ledger."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    expr,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from treeledger.functions.events import (
    CHANGE_COUNT_COLUMNS,
    COUNT_COLUMNS,
    has_changes,
    event_id,
    event_payload,
)
from treeledger.functions.times import seconds_between, utc_date
from treeledger.operators.messages import get_announced_imports, decode_messages
from treeledger.operators.ordering import (
    lead_value,
    get_max_group_size,
    position,
    lag_value,
    sum_preceding,
    with_window_columns,
)
from treeledger.operators.skew import join_aggregate
from treeledger.sources.tables import IMPORT_KEY


def completed(imports: DataFrame) -> DataFrame:
    """Return imports that have a finish time and all four counts."""
    return imports.filter(
        " AND ".join(
            f"{column} IS NOT NULL" for column in ("finished_at", *COUNT_COLUMNS)
        )
    )


def find_undelivered_events(
    imports: DataFrame, outbox: DataFrame, messages: DataFrame
) -> DataFrame:
    """Classify import events missing from the stream as 'queued', 'expired' or 'lost' (with a payload to resend)."""
    stream_start = messages.agg(F.min("sent_at")).scalar()
    status = (
        when(col("queued"), "queued")
        .when(col("finished_at") < stream_start, "expired")
        .otherwise("lost")
    )
    return (
        completed(imports)
        .filter(has_changes())
        .join(get_announced_imports(decode_messages(messages)), IMPORT_KEY, "left_anti")
        .withColumn("event_id", event_id())
        .join(outbox.selectExpr("id AS event_id", "true AS queued"), "event_id", "left")
        .withColumn("status", status)
        .withColumn("payload", when(col("status") == "lost", event_payload()))
        .select("import_id", "tree_id", "event_id", "status", "payload")
    )


def find_count_mismatches(
    imports: DataFrame, entries: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Return recorded counts that do not reconcile with the previous import, the tombstones or the catalog size."""
    ledger = with_window_columns(
        completed(imports).select(*IMPORT_KEY, *COUNT_COLUMNS),
        ["tree_id"],
        ["import_id"],
        size_before=lag_value("entry_count"),
        next_import_id=lead_value("import_id"),
    )
    removal_counts = tombstones.groupBy(
        "tree_id", col("removed_at").alias("import_id")
    ).agg(count("*").alias("removals"))
    catalog_sizes = entries.groupBy("tree_id").agg(count("*").alias("catalog_size"))
    checks = """stack(3,
        'balance', entry_count, coalesce(size_before, 0) + new_count - deleted_count,
        'removals', deleted_count, coalesce(removals, 0),
        'catalog_size', entry_count, if(next_import_id IS NULL, coalesce(catalog_size, 0), NULL)
    ) AS (check_name, recorded, expected)"""
    return (
        join_aggregate(
            ledger.join(removal_counts, IMPORT_KEY, "left"),
            catalog_sizes,
            "tree_id",
            "left",
        )
        .selectExpr(*IMPORT_KEY, checks)
        .filter("recorded != expected")
        .select("import_id", "check_name", "tree_id", "recorded", "expected")
    )


def build_weekly_history(imports: DataFrame) -> DataFrame:
    """Aggregate each tree's imports, changes and size by week, from its first week to the last week of any tree."""
    sum_columns = ("import_count", *CHANGE_COUNT_COLUMNS)
    week = trunc(utc_date("finished_at"), "week")
    ledger = completed(imports).withColumns({"week": week, "import_count": lit(1)})
    active_weeks = ledger.groupBy("tree_id", "week").agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        max_by("entry_count", struct("finished_at", "import_id")).alias("entry_count"),
    )
    # There is one row per tree and active week. Explode each to fill the following weeks that have no imports.
    next_active_week = expr("lead(week) OVER (PARTITION BY tree_id ORDER BY week)")
    last_covered_week = coalesce(
        date_sub(next_active_week, 7), ledger.agg(F.max("week")).scalar()
    )
    return (
        active_weeks.withColumn("quiet_days", datediff(last_covered_week, "week"))
        .selectExpr("*", "explode(sequence(0, quiet_days, 7)) AS days_later")
        .selectExpr(
            "tree_id",
            "date_add(week, days_later) AS week_start",
            *(f"if(days_later = 0, {name}, 0) AS {name}" for name in sum_columns),
            "entry_count",
        )
    )


def summarize_import_health(imports: DataFrame) -> DataFrame:
    """Report each tree's import counts by state, longest failure streak, exact median duration and longest pause."""
    state_expr = "CASE WHEN waiting THEN 'waiting' WHEN finished_at IS NULL THEN 'failed' ELSE 'finished' END AS state"
    ledger = imports.selectExpr(*IMPORT_KEY, "started_at", "finished_at", state_expr)
    max_group_size = get_max_group_size(ledger, "tree_id")
    state_counts = ledger.groupBy("tree_id").agg(
        *(
            expr(f"count_if(state = '{state}') AS {state}_count")
            for state in ("finished", "failed", "waiting")
        )
    )

    # Consecutive failures have the same number of prior successes, which identifies their streak.
    prior_successes = sum_preceding(expr("if(state = 'finished', 1, 0)"))
    attempts = with_window_columns(
        ledger.filter("state != 'waiting'"),
        ["tree_id"],
        ["import_id"],
        max_group_size,
        run=prior_successes,
    )
    failure_streaks = (
        attempts.filter("state = 'failed'").groupBy("tree_id", "run").count()
    )
    longest_streaks = failure_streaks.groupBy("tree_id").agg(
        F.max("count").alias("longest_failure_run")
    )

    finished_imports = ledger.filter("state = 'finished'").withColumn(
        "seconds", seconds_between("started_at", "finished_at")
    )
    with_previous_finish = with_window_columns(
        finished_imports,
        ["tree_id"],
        ["finished_at", "import_id"],
        max_group_size,
        before=lag_value("finished_at"),
    )
    pauses = with_previous_finish.groupBy("tree_id").agg(
        F.max("finished_at").alias("last_finished_at"),
        F.max(seconds_between("before", "finished_at")).alias("longest_pause_seconds"),
    )

    # `median` would hold all of a tree's values in memory, so select the middle rows by rank instead.
    ranked_by_duration = with_window_columns(
        finished_imports,
        ["tree_id"],
        ["seconds", "import_id"],
        max_group_size,
        place=position(),
    )
    middle_rows = join_aggregate(ranked_by_duration, state_counts, "tree_id").filter(
        "abs(2 * place - finished_count - 1) <= 1"
    )
    medians = middle_rows.groupBy("tree_id").agg(avg("seconds").alias("median_seconds"))

    report = reduce(
        lambda left, right: left.join(right, "tree_id", "left"),
        (state_counts, longest_streaks, pauses, medians),
    )
    return report.fillna({"longest_failure_run": 0}).select(
        *state_counts.columns,
        "longest_failure_run",
        "last_finished_at",
        "median_seconds",
        "longest_pause_seconds",
    )
