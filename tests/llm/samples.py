"""Test corpora and helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import assert_rows_equal, arrow_to_rows

DOCS_SCHEMA = "doc_id long, text string"
SHORT_WORDS = ("the", "of", "and", "to", "in", "is", "it", "on")


def prose(seed: int, words: int = 120, line_words: int = 30) -> str:
    """Generate synthetic sentences that are unique to `seed`."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        pseudoword = "".join(
            rng.choice("bdfglmnprst") + rng.choice("aeiouéü")
            for _ in range(rng.randint(2, 4))
        )
        separator = (
            ".\n" if position % line_words == 0 else ". " if position % 10 == 0 else " "
        )
        return (
            rng.choice(SHORT_WORDS) if rng.random() < 0.3 else pseudoword
        ) + separator

    return "".join(map(generate_word, range(1, words + 1))).strip()


EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n",
        "\n\n \r\n",
        "a",
        "two words",
        "Tab\tand\x0bvertical\x0cfeed\rreturn",
        "nul\0byte",
        "end  ",
    ),
    *(
        "ÀÉ İı ß Σς",
        "non\u00a0breaking \u00a0\u2003 \u3000spaces\x85\x1c",
        "漢字かな 🙂🙂 e\u0301",
        "it's  they'll 'd 12,5",
    ),
    "x" * 20_000,
    prose(-1, words=40_000),
)
# Edge-case texts, a duplicate row, an id with conflicting texts, and null ids.
EDGE_CASE_DOCS = (
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, prose(100))] * 2,
    (100, prose(101)),
    (None, "no id"),
    (None, None),
)


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return arrow_to_rows(
        pq.read_table(Path(folder, f"{table}.parquet"), columns=list(columns))
    )


def assert_matches_sql(df: DataFrame, folder: str, table: str, sql: str) -> None:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = conn.sql(sql).arrow().read_all()
        actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(arrow_to_rows(actual), arrow_to_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
