"""Toxicity scoring with a bag-of-subwords classifier trained on a bounded sample of labeled documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from treeledger.frames import with_columns_evaluated_once
from treeledger.llm.batches import WorkerCachedCallable, map_slices
from treeledger.llm.columns import AliasedTable, sanitize_text
from treeledger.llm.subwords import SubwordModel, TrainingConfig, fit
from treeledger.sources.scratch import materialize

CLEAN, TOXIC = 0, 1
TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class SamplingConfig:
    """Per-class limits on the training sample. They bound the single training task and do not apply to scoring.

    Rows are sampled in order of their ID hash. Texts that exceed the remaining byte budget are skipped, not truncated.
    """

    rows: int = 2500
    text_bytes: int = 8_000_000


def held_out(doc_id: Column | str) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation, or null if its ID is null."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return crc32(doc_id.cast("string")) % 5 == 0


def train(
    docs: DataFrame,
    labels: DataFrame,
    sampling_config: SamplingConfig = SamplingConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on documents `(doc_id, text)` joined to labels `(doc_id, toxic)`, using only the text for features.

    Rows with a null ID or a label other than 0 or 1 are ignored. Rows are deduplicated by ID, keeping the maximum label
    (toxic if any label is) and the lexicographically largest text. If either class has no examples, the model returns a
    constant score, which is low unless all examples were toxic.
    """
    labels = labels.select("doc_id", col("toxic").cast("int").alias("label")).filter(
        col("label").isin(CLEAN, TOXIC)
    )
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    labels = materialize(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    label_counts = dict(labels.groupBy("label").count().collect())
    sort_keys = xxhash64("doc_id"), col("doc_id")
    clean, toxic = (
        labels.filter(col("label") == label)
        .orderBy(*sort_keys)
        .limit(sampling_config.rows)
        for label in (CLEAN, TOXIC)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(clean.unionByName(toxic)), "doc_id"
    )
    examples = examples.groupBy("doc_id", "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, sample_labels = _collect_within_budget(
            batches, sampling_config.text_bytes
        )
        n_labeled = np.array([label_counts.get(CLEAN, 0), label_counts.get(TOXIC, 0)])
        n_sampled = np.bincount(sample_labels, minlength=2)
        if n_sampled.all():
            model = fit(
                texts,
                sample_labels,
                (n_labeled / n_sampled)[sample_labels],
                2,
                training_config,
            )
        else:
            empty_params = (
                np.empty(0, np.int64),
                np.empty((0, 1), np.float32),
                np.zeros((1, 2), np.float32),
            )
            model = SubwordModel(
                training_config.bucket_bits,
                *empty_params,
                bias=np.log(n_labeled + [1, 0.1]),
            )
        yield pa.record_batch({"model": [model.to_bytes()]})

    model_rows = (
        examples.repartition(1)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(fit_sample, "model binary")
        .collect()
    )
    return SubwordModel.from_bytes(
        model_rows[0].model
        if model_rows
        else next(fit_sample(iter([])))["model"][0].as_py()
    )


def toxicity(spark: SparkSession, model: SubwordModel, text: Column | str) -> Column:
    """Return the probability that the full text is toxic. Null or empty texts have no n-grams and get the base rate.

    The model is broadcast; it has at most `2 ** bucket_bits` vectors.
    """

    def load_scorer(model_bytes: bytes):
        loaded_model = SubwordModel.from_bytes(model_bytes)
        return lambda texts: pa.array(loaded_model.probabilities(texts)[:, TOXIC])

    return map_slices(
        sanitize_text(text),
        WorkerCachedCallable(spark, load_scorer, model.to_bytes()),
        "double",
    )


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Score `text` without a shuffle, adding or replacing `score` and `predicted` (1 if `score >= TOXICITY_THRESHOLD`)."""
    aliased = AliasedTable(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return aliased.restore(
        _with_toxicity_score(aliased, model), score=col("score"), predicted=predicted
    )


def filter_non_toxic(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return the rows that score below `TOXICITY_THRESHOLD`, with all columns unchanged."""
    aliased = AliasedTable(docs)
    return aliased.restore(
        _with_toxicity_score(aliased, model).filter(col("score") < TOXICITY_THRESHOLD)
    )


def _with_toxicity_score(docs: AliasedTable, model: SubwordModel) -> DataFrame:
    return with_columns_evaluated_once(
        docs.rows, score=toxicity(docs.rows.sparkSession, model, docs["text"])
    )


def _collect_within_budget(
    batches: Iterator[pa.RecordBatch], max_bytes_per_class: int
) -> tuple[pa.Array, np.ndarray]:
    texts = []
    labels = []
    remaining_bytes = [max_bytes_per_class, max_bytes_per_class]
    for batch in batches:
        for text, label in zip(
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["label"].to_pylist(),
        ):
            if len(text) <= remaining_bytes[label]:
                remaining_bytes[label] -= len(text)
                texts.append(text)
                labels.append(label)
    return pa.array(texts, pa.large_string()), np.array(labels, np.intp)
