from collections import Counter
from functools import reduce
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    assert_matches_sql,
    get_executed_plan,
    prose,
)
from tests.support import assert_rows_equal, make_dataframe
from treeledger.llm import queries, queries_sql
from treeledger.llm.line_dedup import LineFrequencyStore, dedup_lines, hash_lines


def brute_force_dedup_lines(docs, min_documents, min_chars=1):
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_counts = Counter(
        key for _, text in docs for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_chars
            or doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


CORPUS = (
    *EDGE_CASE_DOCS,
    *(
        (200 + n, f"{prose(n)}\n{footer}\n\nÉté {n % 2}")
        for n, footer in enumerate([" Footer\r", "FOOTER", "footer\t"])
    ),
    *(
        (300 + n, f"{case_variant}\nonly twice\nonly twice\n\u00a0footer")
        for n, case_variant in enumerate(["été 0", "ÉTÉ 0"])
    ),
    (400, "footer\n" * 50_000 + "last"),
    (None, "footer\nok"),
    *[(500, "ok")] * 2,
)


@pytest.mark.parametrize(("batches", "min_chars"), [(1, 1), (5, 3)])
def test_deduplicates_edge_case_rows_for_any_batch_count(
    spark, settings, batches, min_chars
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        docs_df = make_dataframe(
            spark,
            f"{DOCS_SCHEMA}, n_lines string, key string, row string, lost string",
            CORPUS,
        )
        result_df = dedup_lines(docs_df, 3, min_chars, batches)
        assert result_df.columns == [*docs_df.columns, "n_dropped"]
        assert_rows_equal(
            result_df.drop("key", "row", "lost"),
            brute_force_dedup_lines(CORPUS, 3, min_chars),
        )


def test_runs_are_sorted_compacted_and_resumable(spark, tmp_path):
    def add_batch(batch_id: int) -> LineFrequencyStore:
        store = LineFrequencyStore(spark, str(tmp_path), min_documents=2, fanout=2)
        store.add(
            hash_lines(
                make_dataframe(
                    spark,
                    DOCS_SCHEMA,
                    [(batch_id, f"everywhere\n{prose(batch_id, 600)}")],
                )
            ),
            batch_id,
        )
        return store

    def read_hashes(run_name: str) -> list[list[bytes]]:
        return [
            pq.read_table(file)["line_hash"].to_pylist()
            for file in Path(tmp_path, run_name).glob("*.parquet")
        ]

    assert add_batch(0).frequent().count() == add_batch(0).frequent().count() == 0
    assert add_batch(1).live() == [range(2)]
    store = add_batch(2)
    assert store.live() == [range(2), range(2, 3)] and store.frequent().count() == 1
    assert store.superseded() == [f"{tmp_path}/run-0-1", f"{tmp_path}/run-1-2"]
    assert all(
        file_hashes == sorted(file_hashes) for file_hashes in read_hashes("run-0-2")
    )
    # A line that is already frequent is not written to later runs.
    assert [
        sum(map(len, read_hashes(run_name))) for run_name in ("run-1-2", "run-2-3")
    ] == [21, 20]
    with pytest.raises(ValueError, match="batch 3 must come"):
        add_batch(4)


def test_runs_merge_without_shuffle_or_leftover_tables(spark, tmp_path):
    store = LineFrequencyStore(spark, str(tmp_path / "it's 100% odd"), min_documents=3)
    assert store.frequent().count() == 0
    for batch_id in range(3):
        store.add(
            hash_lines(
                make_dataframe(
                    spark,
                    DOCS_SCHEMA,
                    [(batch_id, f"{prose(-2, 900)}\n{prose(batch_id)}")],
                )
            ),
            batch_id,
        )
    assert len(store.live()) == 3 and store.frequent().count() == 30
    assert "Exchange" not in get_executed_plan(store.frequent())
    counts_df = (
        make_dataframe(spark, "line_hash binary", [(b"a",)])
        .groupBy("line_hash")
        .count()
        .toDF("line_hash", "documents")
    )
    plan = get_executed_plan(reduce(store._without_settled, store.live(), counts_df))
    assert (
        plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 3
        and plan.count("Exchange") == 1
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("treeledger_")
    ]


def test_merges_runs_written_with_different_shuffle_partition_counts(
    spark, settings, tmp_path
):
    store = LineFrequencyStore(spark, str(tmp_path), min_documents=3, fanout=2)
    for batch_id, num_partitions in enumerate([3, 8, 5]):
        with settings({"spark.sql.shuffle.partitions": num_partitions}):
            store.add(
                hash_lines(
                    make_dataframe(
                        spark,
                        DOCS_SCHEMA,
                        [(batch_id, f"{prose(-2, 900)}\n{prose(batch_id)}")],
                    )
                ),
                batch_id,
            )
    assert store.frequent().count() == 30


def test_salts_join_when_line_appears_in_every_document(spark, settings):
    docs = [(n, f"own line {n}\nfooter") for n in range(300)]
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = dedup_lines(make_dataframe(spark, DOCS_SCHEMA, docs), batches=1)
        assert "_salt" in get_executed_plan(result_df)
        assert_rows_equal(result_df, brute_force_dedup_lines(docs, 10))


def test_empty_table(spark):
    assert dedup_lines(make_dataframe(spark, DOCS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.shared_line_removal(spark, sample),
        sample,
        "documents",
        queries_sql.SHARED_LINE_REMOVAL,
    )
