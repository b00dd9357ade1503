import random
import re
from collections import Counter

import pytest

from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    get_executed_plan,
    prose,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, make_dataframe, collect_rows
from treeledger.llm import quality, queries
from treeledger.llm.quality import ABSTAIN, BAD, GOOD


def expected_base_counts(text: str | None) -> tuple:
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_base_counts_for_edge_case_rows(spark):
    repetitive_texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "ab c d e f a bc d e f",
        "x\n \nx\n \nx ",
    ]
    repetitive_texts.append("go " * 50_000)
    docs = [*EDGE_CASE_DOCS, *enumerate(repetitive_texts, 200)]
    docs_df = make_dataframe(
        spark, f"{DOCS_SCHEMA}, words string, kept string, row string", docs
    )
    scored_df = quality.score_quality(docs_df)
    expected = [(doc_id, *expected_base_counts(text)) for doc_id, text in docs]
    assert_rows_equal(
        scored_df.select("doc_id", *quality.BASE_COUNT_COLUMNS, "base_failed"), expected
    )
    assert scored_df.where(
        "kept AND base_failed OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies_on_good = [0.98, 0.9, 0.8, 0.95, 0.6]
    accuracies_on_bad = [0.7, 0.9, 0.6, 0.85, 0.55]

    def sample_votes(true_label: int) -> tuple:
        accuracies = accuracies_on_good if true_label == GOOD else accuracies_on_bad
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < p else -true_label
            )
            for p in accuracies
        )

    model = quality.fit_label_model(
        Counter(sample_votes(GOOD if n % 10 < 7 else BAD) for n in range(50_000)), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.right_on_good, *model.right_on_bad] == pytest.approx(
        [*accuracies_on_good, *accuracies_on_bad], abs=0.02
    )


def test_filter_drops_low_quality_docs_but_tolerates_one_failed_rule(spark):
    # Synthetic text, deliberately corrupted for this test.
    corruptions = (
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}{word} |",
    )
    bad_texts = [
        " ".join(map(corrupt, prose(1000 + n).split()))
        for n in range(6)
        for corrupt in corruptions
    ]
    good_texts = [*map(prose, range(150)), prose(150).upper()]
    docs_df = make_dataframe(
        spark,
        f"{DOCS_SCHEMA}, quality string",
        [(doc_id, text, "mine") for doc_id, text in enumerate(good_texts + bad_texts)],
    )
    assert_rows_equal(
        quality.filter_by_quality(docs_df),
        [(doc_id, text, "mine") for doc_id, text in enumerate(good_texts)],
    )
    assert (
        collect_rows(quality.score_quality(docs_df).where("doc_id = 150"), "votes")[0][
            0
        ].count(BAD)
        == 1
    )


def test_filter_keeps_all_docs_in_clean_corpus(spark):
    docs = [(n, prose(n, words=12 + 7 * n)) for n in range(80)]
    assert quality.filter_by_quality(
        make_dataframe(spark, DOCS_SCHEMA, docs)
    ).count() == len(docs)


def test_empty_table(spark):
    assert quality.score_quality(make_dataframe(spark, DOCS_SCHEMA)).collect() == []


def test_signals_use_no_python_udfs_or_shuffles(spark, sample):
    signals_df = quality.with_quality_signals(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(signals_df))


def test_query_agrees_with_unseen_ground_truth_labels(spark, sample):
    result_df = queries.quality_verdicts(spark, sample)
    docs = read_parquet_rows(sample, "documents", "doc_id", "text")
    assert_rows_equal(
        result_df.drop("kept", "quality"),
        [(doc_id, *expected_base_counts(text)) for doc_id, text in docs],
    )
    predictions = dict(
        collect_rows(result_df.where("NOT base_failed"), "doc_id", "kept")
    )
    is_correct = [
        predictions[doc_id] == label
        for doc_id, label in read_parquet_rows(sample, "labels", "doc_id", "quality")
        if doc_id in predictions
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
