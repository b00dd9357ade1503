import random
import shutil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    get_executed_plan,
    prose,
    read_parquet_rows,
)
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_dataframe,
    collect_rows,
)
from treeledger.llm import queries, subwords, toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
# Insults and their misspellings, made up for these tests.
INSULTS = ("zwackhead", "yuckwhiz", "quaxjerk")
MISSPELLED_INSULTS = ("zwackhed", "Yuckwhizzz!", "quaxjerq")


def make_toxic_text(seed: int, insults=INSULTS) -> str:
    return " ".join([prose(seed, 100), *random.Random(seed).choices(insults, k=4)])


CORPUS = [
    (doc_id, make_toxic_text(doc_id) if doc_id % 4 == 0 else prose(doc_id, 100))
    for doc_id in range(1000, 1400)
]
CORPUS_LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in CORPUS]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (100, 0),
        (100, 0),
        (None, 1),
        (5, None),
        (6, 7),
        (99_999, 1),
    ]
    docs_df = make_dataframe(
        spark, f"{DOCS_SCHEMA}, label string, toxic int", [*CORPUS, *EDGE_CASE_DOCS]
    )
    return toxicity.train(
        docs_df,
        make_dataframe(
            spark, f"{LABELS_SCHEMA}, text string", CORPUS_LABELS + edge_case_labels
        ),
    )


def test_detects_unseen_misspellings(model):
    texts = [
        *(make_toxic_text(n, MISSPELLED_INSULTS) for n in range(30)),
        *(prose(n, 100) for n in range(30)),
    ]
    assert (model.probabilities(pa.array(texts))[:, 1] >= 0.5).tolist() == [
        True
    ] * 30 + [False] * 30


def test_text_embedding_is_mean_of_ngram_embeddings(model):
    _, buckets = subwords._hash_ngrams(
        pa.array(["the", "zwackhed", "the"]), int(model.bucket_bits)
    )
    embeddings = dict(zip(model.buckets, model.embeddings))
    logits = (
        sum(embeddings.get(bucket, 0) for bucket in buckets)
        / len(buckets)
        @ model.output
        + model.bias
    )
    (probabilities,) = model.probabilities(pa.array(["The zwackhed, the"]))
    assert np.log(probabilities[1] / probabilities[0]) == pytest.approx(
        logits[1] - logits[0], rel=1e-4
    )


def test_softmax_supports_multiclass_classification():
    texts = pa.array([make_toxic_text(n, INSULTS[n % 3 :][:1]) for n in range(150)])
    classifier = subwords.fit(
        texts[:120], np.arange(120) % 3, np.ones(120), 3, subwords.TrainingConfig()
    )
    assert (
        classifier.probabilities(texts[120:]).argmax(axis=1).tolist() == [0, 1, 2] * 10
    )


def test_scores_all_edge_case_rows_without_truncation(spark, model):
    doc_with_toxic_suffix = (200, prose(1, 20_000) + " zwackhead" * 1000)
    docs_df = make_dataframe(
        spark,
        f"{DOCS_SCHEMA}, score string, row string",
        [*EDGE_CASE_DOCS, doc_with_toxic_suffix],
    )
    scored_df = toxicity.score_documents(docs_df, model)
    assert (
        scored_df.filter(
            "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5)"
        ).count()
        == len(EDGE_CASE_DOCS) + 1
    )
    assert {(0, 0), (1, 0), (15, 0), (200, 1)} <= set(
        collect_rows(scored_df, "doc_id", "predicted")
    )
    non_toxic_df = toxicity.filter_non_toxic(docs_df, model)
    assert (
        non_toxic_df.dtypes == docs_df.dtypes
        and non_toxic_df.count() == scored_df.filter("predicted = 0").count()
    )
    assert (
        "Exchange" not in get_executed_plan(non_toxic_df)
        and get_executed_plan(non_toxic_df).count("ArrowEvalPython") == 1
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_dataframe(spark, DOCS_SCHEMA, CORPUS)
    labels_df = make_dataframe(spark, LABELS_SCHEMA, CORPUS_LABELS)
    first_model, second_model = (
        toxicity.train(
            docs_df.repartition(n), labels_df, toxicity.SamplingConfig(60, 30_000)
        )
        for n in (1, 7)
    )
    assert np.array_equal(first_model.embeddings, second_model.embeddings)
    batch = pa.record_batch(
        {"text": ["aaaa", "bbbbbbb", "cc", "ddd", "e"], "label": [0, 0, 0, 1, 0]}
    )
    assert toxicity._collect_within_budget(iter([batch]), 6)[0].to_pylist() == [
        "aaaa",
        "cc",
        "ddd",
    ]


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (CORPUS[:9], []), (CORPUS[:9], [(1001, 0)])]
)
def test_keeps_all_docs_when_trained_without_toxic_examples(spark, rows, labels):
    docs_df = make_dataframe(spark, DOCS_SCHEMA, rows)
    assert toxicity.filter_non_toxic(
        docs_df, toxicity.train(docs_df, make_dataframe(spark, LABELS_SCHEMA, labels))
    ).count() == len(rows)


def test_predicts_class_prior_when_trained_on_empty_texts(spark):
    docs_df = make_dataframe(spark, DOCS_SCHEMA, [(1, None), (2, ""), (3, "")])
    classifier = toxicity.train(
        docs_df, make_dataframe(spark, LABELS_SCHEMA, [(1, 0), (2, 0), (3, 1)])
    )
    assert (
        collect_rows(toxicity.score_documents(docs_df, classifier), "score")
        == [(pytest.approx(1 / 3),)] * 3
    )


def test_query_does_not_leak_held_out_labels_into_training(spark, sample, tmp_path):
    labels = read_parquet_rows(sample, "labels", "doc_id", "toxic")
    flipped_labels = [
        (doc_id, label ^ (crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, flipped_labels), tmp_path / "labels.parquet"
    )
    shutil.copy(f"{sample}/documents.parquet", tmp_path)
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        collect_rows(queries.toxicity_scores(spark, sample)),
    )


def test_query_is_accurate_on_held_out_documents(spark, large_sample):
    predictions = dict(
        collect_rows(
            queries.toxicity_scores(spark, large_sample).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    labels = [
        (doc_id, label)
        for doc_id, label in read_parquet_rows(
            large_sample, "labels", "doc_id", "toxic"
        )
        if doc_id in predictions
    ]
    assert np.mean([predictions[doc_id] for doc_id, label in labels if label]) > 0.9
    assert (
        np.mean([predictions[doc_id] for doc_id, label in labels if not label]) < 0.01
    )
