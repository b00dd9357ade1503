"""Change detection between a catalog and any number of successive listings, in one shuffle.

Instead of applying imports sequentially, all observations of a path are grouped and ordered, and each is compared
with the previous and next one. The catalog, tombstones, counts and versions are projections of that path history.
Very large trees are distributed by path, whether or not the import validation results are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    nullif,
    when,
)

from treeledger.frames import prefilter_by_keys
from treeledger.functions.events import (
    CHANGE_COUNT_COLUMNS,
    COUNT_COLUMNS,
    EVENT_NAME,
    has_changes,
    event_id,
    event_payload,
)
from treeledger.functions.paths import extension
from treeledger.operators.listings import filter_listed_entries
from treeledger.operators.skew import SALT_COLUMN, join_aggregate, salted_join
from treeledger.session import fits_broadcast
from treeledger.sources.tables import FILE_KEY, IMPORT_KEY

# Paths are unique within an accepted listing, so a partition has at most one row per pending import of its tree.
_HISTORY_WINDOW = f"PARTITION BY tree_id, path, {SALT_COLUMN} ORDER BY step"
_ENTRY_FIELDS = [
    "ext1",
    "entry_type",
    "entry_bytes",
    "entry_mtime",
    "first_discovery_at",
    "last_change_at",
]


def get_imported_trees(validation_results: DataFrame) -> DataFrame:
    """Return the IDs of the trees that have an accepted import."""
    return validation_results.filter("accepted AND step = 1").select("tree_id")


def _build_observations(
    entries: DataFrame, listings: DataFrame, imports: DataFrame
) -> DataFrame:
    """Union the listing rows of the given imports with their trees' catalog rows, which become step 0.

    `imports` has the columns `(tree_id, import_id, step, next_import_id)`.
    """
    catalog_steps = imports.filter("step = 1").selectExpr(
        "tree_id", "0L AS step", "import_id AS next_import_id"
    )
    steps = imports.unionByName(catalog_steps, allowMissingColumns=True)
    steps = steps.selectExpr(
        "*", "import_id IS NULL AS is_stored", "coalesce(import_id, 0) AS listing"
    )
    listed = filter_listed_entries(listings)
    if not fits_broadcast(steps):
        entries = prefilter_by_keys(entries, catalog_steps, ["tree_id"])
        listed = prefilter_by_keys(listed, imports, IMPORT_KEY)
    stored = entries.selectExpr(
        "*", "true AS is_stored", "0L AS listing", "unix_millis(mtime) AS mtime_ms"
    )
    listed = listed.withColumn("is_stored", lit(False)).withColumnRenamed(
        "import_id", "listing"
    )
    observations = stored.unionByName(listed, allowMissingColumns=True)
    return salted_join(
        observations, steps, ["tree_id", "is_stored", "listing"], "path"
    ).drop("is_stored", "listing")


def build_path_history(
    entries: DataFrame, listings: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return one row per observation of a path in the catalog or an accepted listing, for trees with such a listing.

    - `import_id` (null for the catalog), `step`, `type`, `bytes`, `mtime_ms`: the observation itself.
    - `status`: 'stored' for the catalog, else 'new', 'changed' or 'unchanged'. Changes are detected by mtime only.
    - `fate`: 'deleted', 'changed' or 'unchanged' by the import `next_import_id`; null after the tree's last import.
    """
    accepted_imports = validation_results.filter("accepted").select(
        *IMPORT_KEY, "step", "next_import_id"
    )
    observations = _build_observations(entries, listings, accepted_imports)

    def compare_adjacent(window_func: str, offset: int, missing_status: str) -> str:
        return f"""CASE WHEN {window_func}(step) OVER ({_HISTORY_WINDOW}) IS DISTINCT FROM step + {offset} THEN '{missing_status}'
                        WHEN {window_func}(mtime_ms) OVER ({_HISTORY_WINDOW}) = mtime_ms THEN 'unchanged'
                        ELSE 'changed' END"""

    return observations.selectExpr(
        "*",
        f"if(step = 0, 'stored', {compare_adjacent('lag', -1, 'new')}) AS status",
        f"if(next_import_id IS NULL, NULL, {compare_adjacent('lead', 1, 'deleted')}) AS fate",
    )


def with_catalog_rows(history: DataFrame) -> DataFrame:
    """Return the observations that start or end a version, each with the path's resulting catalog row.

    That row is in `ext1`, `entry_type`, `entry_bytes`, `entry_mtime`, `first_discovery_at` and `last_change_at`.
    """

    def forward_fill(
        stored_column: str, listed_expr: str, update_condition: str
    ) -> str:
        value = f"CASE WHEN status = 'stored' THEN {stored_column} WHEN {update_condition} THEN {listed_expr} END"
        return f"last({value}) IGNORE NULLS OVER ({_HISTORY_WINDOW} ROWS UNBOUNDED PRECEDING)"

    is_insert = "status = 'new'"
    is_upsert = "status IN ('new', 'changed')"
    version_boundaries = history.filter(
        "status != 'unchanged' OR fate IS DISTINCT FROM 'unchanged'"
    )
    return version_boundaries.withColumn(
        "new_ext1", when(expr(is_insert), extension("path"))
    ).selectExpr(
        *(
            *FILE_KEY,
            SALT_COLUMN,
            "import_id",
            "next_import_id",
            "step",
            "type",
            "bytes",
            "mtime_ms",
            "status",
            "fate",
        ),
        f"{forward_fill('ext1', 'new_ext1', is_insert)} AS ext1",
        f"{forward_fill('type', 'type', is_insert)} AS entry_type",
        f"{forward_fill('bytes', 'bytes', is_upsert)} AS entry_bytes",
        f"{forward_fill('mtime', 'timestamp_millis(mtime_ms)', is_upsert)} AS entry_mtime",
        f"{forward_fill('first_discovery_at', 'import_id', is_insert)} AS first_discovery_at",
        f"{forward_fill('last_change_at', 'import_id', is_upsert)} AS last_change_at",
    )


def select_import_effects(history: DataFrame) -> DataFrame:
    """Select the rows and columns needed by `build_final_entries`, `build_tombstones` and `import_outcomes`."""
    effects = with_catalog_rows(history).filter(
        "status IN ('new', 'changed') OR fate IS NULL OR fate = 'deleted'"
    )
    return effects.select(
        *FILE_KEY, "import_id", "next_import_id", "status", "fate", *_ENTRY_FIELDS
    )


def compute_listing_effects(
    entries: DataFrame, listings: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Compute the effects of the accepted listings, as returned by `select_import_effects`.

    Window functions have a high per-path overhead, even with few observations. If no tree has a second import, a path
    has at most one stored and one listed observation, so an outer join compares them instead, still in one shuffle.
    """
    imports = validation_results.filter("accepted").select(IMPORT_KEY)
    if (
        fits_broadcast(imports)
        and validation_results.filter("accepted AND step > 1").isEmpty()
    ):
        return _compute_single_import_effects(entries, listings, broadcast(imports))
    return select_import_effects(
        build_path_history(entries, listings, validation_results)
    )


def _compute_single_import_effects(
    entries: DataFrame, listings: DataFrame, imports: DataFrame
) -> DataFrame:
    stored = entries.join(imports, "tree_id").withColumn("is_stored", lit(True))
    listed = filter_listed_entries(listings).join(imports, IMPORT_KEY, "left_semi")
    listed = listed.selectExpr(
        *IMPORT_KEY, "path", "type AS listed_type", "bytes AS listed_bytes", "mtime_ms"
    )
    # Accepted listings have no null mtimes, so only deleted paths get the 'stored' status.
    status = """CASE WHEN mtime_ms IS NULL THEN 'stored'
                     WHEN is_stored IS NULL THEN 'new'
                     WHEN unix_millis(mtime) = mtime_ms THEN 'unchanged'
                     ELSE 'changed' END"""
    is_delete = "status = 'stored'"
    is_insert = "status = 'new'"
    is_upsert = "status IN ('new', 'changed')"
    return (
        stored.join(listed, [*IMPORT_KEY, "path"], "full")
        .withColumn("status", expr(status))
        .withColumn(
            "ext1", when(expr(is_insert), extension("path")).otherwise(col("ext1"))
        )
        .selectExpr(
            *FILE_KEY,
            f"if({is_delete}, NULL, import_id) AS import_id",
            f"if({is_delete}, import_id, NULL) AS next_import_id",
            "status",
            f"if({is_delete}, 'deleted', NULL) AS fate",
            "ext1",
            f"if({is_insert}, listed_type, type) AS entry_type",
            f"if({is_upsert}, listed_bytes, bytes) AS entry_bytes",
            f"if({is_upsert}, timestamp_millis(mtime_ms), mtime) AS entry_mtime",
            f"if({is_insert}, import_id, first_discovery_at) AS first_discovery_at",
            f"if({is_upsert}, import_id, last_change_at) AS last_change_at",
        )
    )


def build_final_entries(effects: DataFrame) -> DataFrame:
    """Return the catalog rows of the imported trees after their last import."""
    column_mapping = {
        "entry_type": "type",
        "entry_bytes": "bytes",
        "entry_mtime": "mtime",
    }
    return (
        effects.filter("fate IS NULL")
        .select(*FILE_KEY, *_ENTRY_FIELDS)
        .withColumnsRenamed(column_mapping)
    )


def build_tombstones(effects: DataFrame) -> DataFrame:
    """Return a tombstone for each path deletion detected by an import."""
    return effects.filter("fate = 'deleted'").selectExpr(
        *FILE_KEY, "ext1", "next_import_id AS removed_at"
    )


def import_outcomes(validation_results: DataFrame, effects: DataFrame) -> DataFrame:
    """Return each import with its `outcome`: 'recorded' or 'unchanged' with four counts, or 'rejected' with nulls."""
    unpivoted_effects = effects.selectExpr(
        "stack(2, import_id, status, next_import_id, fate || '_next') AS (import_id, effect)"
    )
    effect_by_column = dict(
        zip(CHANGE_COUNT_COLUMNS, ("new", "changed", "deleted_next"))
    )
    counts = (
        unpivoted_effects.filter(col("effect").isin(*effect_by_column.values()))
        .groupBy("import_id")
        .agg(
            *(
                count_if(col("effect") == effect).alias(name)
                for name, effect in effect_by_column.items()
            )
        )
    )
    is_accepted = col("accepted")
    outcome = (
        when(~is_accepted, "rejected")
        .when(has_changes(), "recorded")
        .otherwise("unchanged")
    )
    return (
        validation_results.join(counts, "import_id", "left")
        .withColumns(
            {name: when(is_accepted, coalesce(name, lit(0))) for name in COUNT_COLUMNS}
        )
        .withColumn("outcome", outcome)
        .select(
            "import_id",
            "tree_id",
            "root_path",
            "started_at",
            "outcome",
            *COUNT_COLUMNS,
            "rejection",
        )
    )


def finalize_ledger_rows(outcomes: DataFrame, finished_at: Column) -> DataFrame:
    """Convert outcomes to ledger rows, dropping unchanged imports and leaving `finished_at` null for rejected ones."""
    finish_time = when(col("outcome") == "recorded", finished_at)
    return outcomes.filter("outcome != 'unchanged'").withColumns(
        {"waiting": lit(False), "finished_at": finish_time}
    )


def build_change_events(ledger_rows: DataFrame) -> DataFrame:
    """Return one outbox row for each finished import with changes, queued at its finish time."""
    return ledger_rows.filter(isnotnull("finished_at") & has_changes()).select(
        event_id().alias("id"),
        lit(EVENT_NAME).alias("name"),
        event_payload().alias("payload"),
        col("finished_at").alias("queued_at"),
    )


def build_entry_versions(
    entries: DataFrame, listings: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return every version of every path (SCD Type 2), with import IDs as `valid_from` and `valid_to`."""
    # Each version is represented by its last observation, which has the version's initial values forward-filled.
    observations = with_catalog_rows(
        build_path_history(entries, listings, validation_results)
    )
    imported_versions = observations.filter(
        "fate IS DISTINCT FROM 'unchanged'"
    ).selectExpr(
        "tree_id",
        "path",
        f"row_number() OVER ({_HISTORY_WINDOW}) AS version_no",
        "entry_bytes AS bytes",
        "entry_mtime AS mtime",
        "last_change_at AS valid_from",
        "next_import_id AS valid_to",
        "fate AS ended_by",
    )
    unaffected_versions = entries.join(
        get_imported_trees(validation_results), "tree_id", "left_anti"
    ).selectExpr(
        "tree_id",
        "path",
        "1 AS version_no",
        "bytes",
        "mtime",
        "last_change_at AS valid_from",
    )
    return imported_versions.unionByName(unaffected_versions, allowMissingColumns=True)


def diff_with_latest_listing(
    entries: DataFrame, listings: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Diff the catalog by path against each tree's latest accepted listing, ignoring intermediate listings."""
    latest_imports = validation_results.filter("accepted AND next_import_id IS NULL")
    comparison = (
        _build_observations(
            entries,
            listings,
            latest_imports.selectExpr(*IMPORT_KEY, "1L AS step", "next_import_id"),
        )
        .withColumn("import_id", coalesce("import_id", "next_import_id"))
        .groupBy(*FILE_KEY, "import_id", SALT_COLUMN)
        .agg(
            expr("max(if(step = 0, bytes, NULL)) AS old_bytes"),
            expr("max(if(step = 1, bytes, NULL)) AS new_bytes"),
            expr("max(mtime) AS old_mtime"),
            expr("timestamp_millis(max(if(step = 1, mtime_ms, NULL))) AS new_mtime"),
        )
    )
    status = """CASE WHEN old_mtime IS NULL THEN 'new'
                     WHEN new_mtime IS NULL THEN 'deleted'
                     WHEN unix_millis(old_mtime) != unix_millis(new_mtime) THEN 'changed'
                     ELSE 'unchanged' END AS status"""
    return comparison.selectExpr(
        *FILE_KEY,
        "import_id",
        status,
        "old_bytes",
        "new_bytes",
        "old_mtime",
        "new_mtime",
    )


def detect_silent_changes(history: DataFrame) -> DataFrame:
    """Return the paths whose final catalog row differs from their latest listing in size or type."""
    latest_observations = with_catalog_rows(history).filter("fate IS NULL")
    return latest_observations.filter(
        "entry_type != type OR entry_bytes != bytes"
    ).selectExpr(
        "tree_id",
        "path",
        "entry_type AS catalog_type",
        "type AS listed_type",
        "entry_bytes AS catalog_bytes",
        "bytes AS listed_bytes",
    )


def detect_mass_changes(
    validation_results: DataFrame, history: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return the imports that delete or rewrite more than a `threshold` fraction of their tree's files."""
    mass_changes = (
        history.filter("type = 'file' AND fate IS NOT NULL")
        .groupBy(col("next_import_id").alias("import_id"))
        .agg(
            expr("count(*) AS files_before"),
            expr("count_if(fate = 'deleted') AS files_deleted"),
            expr("count_if(fate = 'changed') AS files_changed"),
            expr("sum(if(fate = 'deleted', bytes, 0)) AS bytes_deleted"),
        )
        .filter(expr("files_deleted + files_changed") > col("files_before") * threshold)
    )
    alert = """CASE WHEN entry_count = 0 THEN 'empty'
                    WHEN files_deleted >= files_changed THEN 'deletion'
                    ELSE 'rewrite' END AS alert"""
    return mass_changes.join(validation_results, "import_id").selectExpr(
        "import_id", "tree_id", alert, *mass_changes.columns[1:]
    )


def summarize_trees(outcomes: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize the import outcomes and resulting catalog totals for each tree with processed imports."""
    import_stats = outcomes.groupBy("tree_id").agg(
        expr("count_if(outcome != 'rejected') AS accepted_count"),
        expr("count_if(outcome = 'rejected') AS rejected_count"),
        expr("sum(deleted_count) AS removed_count"),
    )
    catalog_stats = entries.groupBy("tree_id").agg(
        expr("count(*) AS entry_count"),
        expr("sum(if(type = 'file', bytes, 0)) AS total_bytes"),
        expr("max(last_change_at) AS last_change_at"),
    )
    summaries = import_stats.join(catalog_stats, "tree_id", "left").fillna(
        0, ["entry_count", "total_bytes", "removed_count"]
    )
    return summaries.select(
        "tree_id",
        "accepted_count",
        "rejected_count",
        *catalog_stats.columns[1:],
        "removed_count",
    )


def with_catalog_types(history: DataFrame) -> DataFrame:
    """Replace `type` in a path history with the catalog's type, which is independent of how imports are batched."""
    first_type = f"last(if(status IN ('stored', 'new'), type, NULL)) IGNORE NULLS OVER ({_HISTORY_WINDOW})"
    return history.withColumn("type", expr(first_type))


def hold_alerted_imports(validation_results: DataFrame, alerts: DataFrame) -> DataFrame:
    """Mark each tree's first alerted import and all its later accepted imports as `held`.

    The later imports would otherwise apply the same change.
    """
    first_alerts = alerts.groupBy("tree_id").agg(F.min("import_id").alias("held_from"))
    is_held = expr("accepted AND coalesce(import_id >= held_from, false)")
    updated_columns = {"held": is_held, "accepted": col("accepted") & ~is_held}
    updated_columns["next_import_id"] = nullif("next_import_id", "held_from")
    return (
        join_aggregate(validation_results, first_alerts, "tree_id", "left")
        .withColumns(updated_columns)
        .drop("held_from")
    )
