"""Audit integrity constraints that a database would enforce but Parquet does not."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from treeledger.functions.entries import ENTRY_TYPES


@dataclass(frozen=True)
class Constraints:
    """A table's unique keys, nullable columns and allowed column values."""

    keys: Sequence[Sequence[str]]
    optional: Sequence[str] = ()
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)


CONSTRAINTS = {
    "imports": Constraints(
        [["import_id"]],
        ["finished_at", "entry_count", "new_count", "changed_count", "deleted_count"],
    ),
    "catalog_entries": Constraints(
        [["tree_id", "path"]], ["ext1"], {"type": ENTRY_TYPES}
    ),
    "tombstones": Constraints([["tree_id", "path", "removed_at"]], ["ext1"]),
    "outbox": Constraints([["id"]]),
    "images": Constraints([["image_id"], ["tree_id", "path"]], ["exif"]),
    "galleries": Constraints(
        [["gallery_id"], ["root_path"]], ["description", "config_ver", "config_path"]
    ),
    "gallery_access": Constraints([["gallery_id", "account"]]),
    "gallery_items": Constraints([["gallery_id", "seq"]]),
    "thumbnails": Constraints([["orig_sha256", "variant"]]),
}

# Each entry is (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("catalog_entries", "first_discovery_at", "imports", "import_id"),
    ("catalog_entries", "last_change_at", "imports", "import_id"),
    ("tombstones", "removed_at", "imports", "import_id"),
    ("gallery_access", "gallery_id", "galleries", "gallery_id"),
    ("gallery_items", "gallery_id", "galleries", "gallery_id"),
    ("gallery_items", "image_id", "images", "image_id"),
)


def count_constraint_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count checked and violating rows for each `rule` ('unique', 'not_null', 'domain') and its `columns`."""
    violation_conditions = {
        ("not_null", name): isnull(name)
        for name in df.columns
        if name not in constraints.optional
    }
    violation_conditions |= {
        ("domain", name): ~col(name).isin(*values)
        for name, values in constraints.domains.items()
    }
    rule_counts = (
        struct(*map(lit, rule), count("*"), count_if(condition))
        for rule, condition in violation_conditions.items()
    )
    report = df.agg(array(*rule_counts).alias("tallies")).select(inline("tallies"))
    for key in constraints.keys:
        count_exprs = (
            "coalesce(sum(count), 0)",
            "coalesce(sum(count) FILTER (WHERE count > 1), 0)",
        )
        report = report.union(
            df.groupBy(*key)
            .count()
            .selectExpr("'unique'", f"'{', '.join(key)}'", *count_exprs)
        )
    return report.toDF("rule", "columns", "checked_rows", "violating_rows")


def audit_constraints(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Run `count_constraint_violations` on every stored table, loading each by name with `read_table`."""
    reports = (
        count_constraint_violations(read_table(table), constraints).select(
            lit(table).alias("table_name"), "*"
        )
        for table, constraints in CONSTRAINTS.items()
    )
    return reduce(DataFrame.union, reports)


def find_dangling_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return foreign key values missing from their parent table, with the number of rows referencing each."""
    reports = []
    for child_table, child_column, parent_table, parent_column in FOREIGN_KEYS:
        key_counts = (
            read_table(child_table)
            .groupBy(col(child_column).alias("missing_id"))
            .agg(count("*").alias("row_count"))
        )
        missing_keys = key_counts.join(
            read_table(parent_table).selectExpr(f"{parent_column} AS missing_id"),
            "missing_id",
            "left_anti",
        )
        reports.append(
            missing_keys.select(
                lit(child_table).alias("child_table"),
                lit(child_column).alias("child_column"),
                "*",
            )
        )
    return reduce(DataFrame.union, reports)
