"""Weakly supervised text quality scoring, using only built-in Spark functions.

Each rule votes good or bad, or abstains. Rule accuracies are estimated without labels from the agreement between rules
(Dawid and Skene, 1979), and the votes are combined into a probability, so one outlier signal does not reject a document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import exp, log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from treeledger.frames import with_columns_evaluated_once
from treeledger.llm.columns import AliasedTable, sanitize_text
from treeledger.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_WINDOW_WORDS = 5
_WINDOW_TYPE = "struct<hash: long, start: int>"
# Matches the last character of a word that ends in a symbol, or in multiple exclamation or question marks.
_TRAILING_SYMBOL_PATTERN = r"[#*$%&|<>!?](?<![^!?][!?])(?!\S)"
# Priors for the label model, and their weight expressed as a number of documents.
_ASSUMED_GOOD_SHARE = 0.85
_ASSUMED_ON_GOOD = 0.99
_ASSUMED_ON_BAD = 0.5
_PRIOR_PSEUDOCOUNT = 20
_MAX_STEPS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class QualityRule:
    """A labeling function made of two SQL conditions on the `with_quality_signals` columns. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"
    ),
    QualityRule(
        "letters",
        bad="n_words >= 25 AND n_non_letters > 0.25 * word_chars",
        good="n_non_letters < 0.1 * word_chars",
    ),
    QualityRule(
        "capitals",
        bad="n_capitals > 0.4 * word_chars",
        good="n_capitals < 0.15 * word_chars",
    ),
    QualityRule(
        "word_length",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
        good="word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
    ),
    QualityRule(
        "plain_words",
        bad="n_words >= 25 AND n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    QualityRule(
        "short_words",
        bad="n_words >= 25 AND n_short_words < 0.08 * n_words",
        good="n_short_words > 0.15 * n_words",
    ),
    QualityRule(
        "vocabulary",
        bad="n_distinct_words < pow(n_words, 0.7)",
        good="n_distinct_words > pow(n_words, 0.8)",
    ),
    QualityRule(
        "stutter", bad="n_stutters > 0.3 * n_words", good="n_stutters < 0.05 * n_words"
    ),
    QualityRule(
        "repeated_passages",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        bad="n_dup_lines > 0.5 * n_lines",
        good="n_lines > 1 AND n_dup_lines < 0.1 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def prior_odds(self) -> float:
        """Return the prior log odds that a document is good."""
        return log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio of each possible vote, per rule."""
        return [
            {
                GOOD: log(good_accuracy / (1 - bad_accuracy)),
                ABSTAIN: 0.0,
                BAD: log((1 - good_accuracy) / bad_accuracy),
            }
            for good_accuracy, bad_accuracy in zip(
                self.right_on_good, self.right_on_bad
            )
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        terms = (
            when(votes[rule_idx] == GOOD, weights[GOOD])
            .when(votes[rule_idx] == BAD, weights[BAD])
            .otherwise(0.0)
            for rule_idx, weights in enumerate(self.evidence())
        )
        return 1 / (1 + F.exp(-reduce(add, terms, lit(self.prior_odds()))))


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `BASE_COUNT_COLUMNS`, `base_failed`, `votes`, `quality` and `kept` per `(doc_id, text)` row.

    A row is kept if `BASE_FAILURE_CONDITION` is false and `quality`, its probability of being good, is at least
    `threshold`. The model is fitted on all rows, including duplicates. Texts are not truncated; a null or empty text
    has no words and fails. IDs may be null or duplicated, and other columns are ignored.
    """
    return _score_texts(
        docs.select("doc_id", sanitize_text("text").alias("text")), rules, threshold
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all columns unchanged. No text is shuffled."""
    aliased = AliasedTable(docs)
    scored = _score_texts(
        aliased.rows.withColumn("text", sanitize_text(aliased["text"])),
        rules,
        threshold,
    )
    return aliased.restore(scored.filter("kept"))


def _score_texts(
    docs: DataFrame, rules: Sequence[QualityRule], threshold: float
) -> DataFrame:
    """Replace `text` with the base counts, `base_failed`, `votes`, `quality` and `kept`."""
    base_columns = (
        *docs.drop("text").columns,
        *BASE_COUNT_COLUMNS,
        expr(BASE_FAILURE_CONDITION).alias("base_failed"),
    )
    votes = array(*(rule.vote() for rule in rules)).alias("votes")
    votes_df = materialize(with_quality_signals(docs).select(*base_columns, votes))
    # Fitting only needs the count of each vote pattern, so at most 3 ** len(rules) rows are collected.
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    scored = votes_df.withColumn(
        "quality", fit_label_model(pattern_counts, len(rules)).probability(col("votes"))
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximization from the document count of each vote pattern."""
    model = _maximization_step([], rule_count)
    prev_posteriors = None
    for _ in range(_MAX_STEPS):
        prior, evidence = model.prior_odds(), model.evidence()
        posteriors = [
            1 / (1 + exp(-prior - sum(map(dict.get, evidence, votes))))
            for votes in pattern_counts
        ]
        if prev_posteriors is not None and all(
            abs(new - old) < _TOLERANCE for new, old in zip(posteriors, prev_posteriors)
        ):
            break
        expected_counts = [
            (votes, count * p, count * (1 - p))
            for (votes, count), p in zip(pattern_counts.items(), posteriors)
        ]
        model, prev_posteriors = (
            _maximization_step(expected_counts, rule_count),
            posteriors,
        )
    return model


def _maximization_step(
    expected_counts: Sequence[tuple[tuple[int, ...], float, float]], rule_count: int
) -> LabelModel:
    """Estimate the model parameters from the expected good and bad document counts of each vote pattern."""

    def smoothed_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + prior * _PRIOR_PSEUDOCOUNT) / (
            successes + failures + _PRIOR_PSEUDOCOUNT
        )

    good_accuracies, bad_accuracies = [], []
    for rule_idx in range(rule_count):
        good_by_vote = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        bad_by_vote = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        for votes, n_good, n_bad in expected_counts:
            good_by_vote[votes[rule_idx]] += n_good
            bad_by_vote[votes[rule_idx]] += n_bad
        good_accuracies.append(
            smoothed_rate(good_by_vote[GOOD], good_by_vote[BAD], _ASSUMED_ON_GOOD)
        )
        # Constrain each rule to be no worse than chance, which prevents label switching.
        bad_accuracies.append(
            max(
                smoothed_rate(bad_by_vote[BAD], bad_by_vote[GOOD], _ASSUMED_ON_BAD),
                1 - good_accuracies[-1],
            )
        )
    total_good = sum(n_good for _, n_good, _ in expected_counts)
    total_bad = sum(n_bad for _, _, n_bad in expected_counts)
    return LabelModel(
        smoothed_rate(total_good, total_bad, _ASSUMED_GOOD_SHARE),
        good_accuracies,
        bad_accuracies,
    )


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. `text` must be non-null. Words are split on ASCII whitespace."""
    df = with_columns_evaluated_once(
        docs,
        words=regexp_extract_all("text", lit(r"\S+"), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        others=array_join(regexp_extract_all("text", lit(r"[^\p{Ll}\s]+"), 0), ""),
    )
    df = with_columns_evaluated_once(df, windows=_window_hashes(col("words")))
    sorted_windows = sort_array(
        transform(
            "windows", lambda window, start: struct(window, start).cast(_WINDOW_TYPE)
        )
    )
    df = with_columns_evaluated_once(
        df, sorted_windows=when(_count_duplicates("windows") > 0, sorted_windows)
    )

    def count_matching_words(condition) -> Column:
        return size(F.filter("words", condition))

    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("others", lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count("others", lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count("others", lit(r"\p{Lu}")),
        "n_odd_words": regexp_count("text", lit(_TRAILING_SYMBOL_PATTERN)),
        "n_short_words": count_matching_words(lambda word: length(word).isin(2, 3)),
        "n_distinct_words": size(array_distinct("words")),
        "n_stutters": count_matching_words(
            lambda word, idx: word == get("words", idx - 1)
        ),
        "n_lines": size("lines"),
        "n_dup_lines": _count_duplicates("lines"),
        "n_repeat_words": coalesce(
            _count_repeated_window_words(col("sorted_windows")), lit(0)
        ),
    }
    df = with_columns_evaluated_once(
        df, **{name: count.cast("long") for name, count in counts.items()}
    )
    return df.select(*docs.columns, *counts)


def _count_duplicates(array_column: str) -> Column:
    return size(array_column) - size(array_distinct(array_column))


def _window_hashes(words: Column) -> Column:
    n_windows = greatest(size(words) - (_WINDOW_WORDS - 1), lit(0))
    shifted = (F.slice(words, 1 + offset, n_windows) for offset in range(_WINDOW_WORDS))
    return transform(arrays_zip(*shifted), lambda window: xxhash64(window))


def _count_repeated_window_words(sorted_windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent, costing O(n log n), not O(n^2)."""

    def is_duplicate(window: Column, idx: Column) -> Column:
        return window["hash"].isin(
            get(sorted_windows, idx - 1)["hash"], get(sorted_windows, idx + 1)["hash"]
        )

    repeated = F.filter(sorted_windows, is_duplicate)
    word_indices = transform(
        repeated,
        lambda window: sequence(window["start"], window["start"] + (_WINDOW_WORDS - 1)),
    )
    return array_size(array_distinct(flatten(word_indices)))
