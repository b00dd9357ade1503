import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_DOCS, prose
from tests.llm.test_toxicity import CORPUS, CORPUS_LABELS, LABELS_SCHEMA
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_dataframe,
    collect_rows,
)
from treeledger.llm import queries
from treeledger.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic documents injected into the corpus to exercise specific pipeline stages.
LOW_QUALITY_DOCS = [
    (1, " ".join(f"{word}###" for word in prose(1).split())),
    (2, "too short"),
    (3, None),
]
DOCS_WITH_FOOTER = [(n, f"{prose(n)}\nSubscribe to our letter.") for n in range(10, 20)]
DUPLICATE_DOCS = [
    (30, prose(30, 3000)),
    (31, prose(30, 3000)),
    (32, f"{prose(30, 3000)} Fin."),
]


def write_corpus(folder, docs, labels) -> str:
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in docs]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), folder / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        [*CORPUS, *LOW_QUALITY_DOCS, *DOCS_WITH_FOOTER, *DUPLICATE_DOCS],
        CORPUS_LABELS,
    )


def test_each_stage_removes_only_targeted_content(spark, planted):
    non_toxic_docs = [doc for doc in CORPUS if doc[0] % 4]
    docs_without_footer = [(doc_id, prose(doc_id)) for doc_id, _ in DOCS_WITH_FOOTER]
    expected_by_stage = (
        [*CORPUS, *DOCS_WITH_FOOTER, *DUPLICATE_DOCS],
        [*non_toxic_docs, *DOCS_WITH_FOOTER, *DUPLICATE_DOCS],
        [*non_toxic_docs, *docs_without_footer, *DUPLICATE_DOCS],
        [*non_toxic_docs, *docs_without_footer, DUPLICATE_DOCS[0]],
    )
    docs_df = queries.read_corpus_table(spark, planted, "documents")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.dtypes == input_dtypes
        assert_rows_equal(
            docs_df,
            [(doc_id, text, "en", "web", len(text)) for doc_id, text in expected],
        )
    assert_rows_equal(
        corpus_pipeline.run(spark, planted),
        collect_rows(queries.packing_layout(docs_df)),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, planted, name, stage
):
    colliding_columns = "row key kept quality score predicted n_lines n_dropped fingerprint length ids".split()
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{column} string" for column in colliding_columns)]
    )
    docs_df = make_dataframe(
        spark,
        schema,
        [(*doc, None, None, None, *colliding_columns) for doc in EDGE_CASE_DOCS],
    )
    result_df = materialize(stage(spark, docs_df, planted))
    assert (15,) in collect_rows(result_df, "doc_id")
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes and set(
            collect_rows(result_df, *colliding_columns)
        ) == {tuple(colliding_columns)}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
