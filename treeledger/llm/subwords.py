"""A text classifier on bags of character n-grams (Joulin et al., "Bag of Tricks for Efficient Text Classification").

Each n-gram is hashed to a row of an embedding table. A text's embeddings are averaged and passed to a linear softmax
classifier. A misspelled word shares most of its n-grams with the correct spelling, so their vectors are similar.
"""

from dataclasses import dataclass
from io import BytesIO
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NGRAM_SIZES = (3, 4, 5)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BATCH_SIZE = 20_000
# Common n-grams are correlated through language and topic, so their variance is higher than their counts suggest.
_BURSTINESS = 10
_FIRST_RATE = 0.025
_OUTPUT_INERTIA = 1.0
_BIAS_INERTIA = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    `sparsity` is the threshold, in standard errors, that an n-gram must exceed to get a nonzero embedding. It is higher
    for n-grams seen fewer than about `rare_count` times, which prevents overfitting to individual texts.
    """

    bucket_bits: int = 20
    dimensions: int = 8
    steps: int = 50
    sparsity: float = 0.05
    rare_count: int = 100
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A sparse embedding table and a softmax layer. `buckets` is sorted, and unlisted buckets have zero embeddings."""

    bucket_bits: int
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of class probabilities per text."""
        bags = SubwordBags(texts, int(self.bucket_bits))
        embeddings = np.zeros((len(bags.buckets), len(self.output)), np.float32)
        _, bag_indices, model_indices = np.intersect1d(
            bags.buckets, self.buckets, assume_unique=True, return_indices=True
        )
        embeddings[bag_indices] = self.embeddings[model_indices]
        return np.exp(_log_softmax(_logits(bags, embeddings @ self.output) + self.bias))

    def to_bytes(self) -> bytes:
        np.savez(buffer := BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, model_bytes: bytes) -> "SubwordModel":
        return cls(**np.load(BytesIO(model_bytes)))


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    weights: np.ndarray,
    n_classes: int,
    config: TrainingConfig,
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer on weighted cross-entropy by accelerated proximal gradient descent."""
    bags = SubwordBags(texts, config.bucket_bits)
    weights, targets = weights / weights.sum(), np.eye(n_classes)[labels]
    prior = weights @ targets
    # Center the features and scale each bucket's update by the inverse variance of its frequency across texts.
    mean = bags.spread(weights)
    smoothing = config.rare_count * (weights @ weights) / np.median(bags.sizes) ** 2
    variance = (
        bags.spread(weights / bags.sizes) + _BURSTINESS * mean**2 + smoothing
    )[:, None].astype(np.float32)
    penalty = (
        config.sparsity
        * float(np.linalg.norm(weights[:, None] * (targets - prior)))
        / np.sqrt(variance)
    )
    preconditioners = (variance, _OUTPUT_INERTIA, _BIAS_INERTIA)

    def compute_loss_and_errors(
        embeddings: np.ndarray, output: np.ndarray, bias: np.ndarray
    ) -> tuple[float, np.ndarray]:
        bucket_logits = embeddings @ output
        log_p = _log_softmax(_logits(bags, bucket_logits) - mean @ bucket_logits + bias)
        return -weights @ (targets * log_p).sum(axis=1), weights[:, None] * (
            np.exp(log_p) - targets
        )

    def compute_gradients(
        embeddings: np.ndarray, output: np.ndarray, errors: np.ndarray
    ) -> list[np.ndarray]:
        class_grads = [
            bags.spread(error) - mean * error.sum() for error in errors.T[1:]
        ]
        bucket_grads = np.column_stack([-sum(class_grads), *class_grads]).astype(
            np.float32
        )
        return [
            bucket_grads @ output.T,
            embeddings.T @ bucket_grads,
            errors.sum(axis=0),
        ]

    def apply_proximal_step(
        embeddings: np.ndarray, output: np.ndarray, bias: np.ndarray, lr: float
    ) -> list[np.ndarray]:
        norms = np.sqrt(np.einsum("bd,bd->b", embeddings, embeddings))[:, None]
        thresholded = embeddings * (
            np.maximum(norms - lr * penalty, 0) / np.maximum(norms, 1e-20)
        )
        return [thresholded, output / max(np.linalg.norm(output), 1), bias]

    output = np.random.default_rng(config.seed).standard_normal(
        (config.dimensions, n_classes), np.float32
    )
    output -= output.mean(axis=1, keepdims=True)
    embeddings = np.zeros((len(bags.buckets), config.dimensions), np.float32)
    params = prev_params = [
        embeddings,
        output / np.linalg.norm(output),
        np.log(prior + 1e-9),
    ]
    lr = _FIRST_RATE
    for step in range(config.steps):
        lookahead = [
            param + step / (step + 3) * (param - prev_param)
            for param, prev_param in zip(params, prev_params)
        ]
        loss, errors = compute_loss_and_errors(*lookahead)
        grads, prev_params, lr = (
            compute_gradients(*lookahead[:2], errors),
            params,
            1.2 * lr,
        )
        # Backtracking line search: halve the learning rate until the loss is no worse than its quadratic approximation.
        while True:
            params = apply_proximal_step(
                *(
                    param - lr / m * g
                    for param, m, g in zip(lookahead, preconditioners, grads)
                ),
                lr,
            )
            deltas = [new - old for new, old in zip(params, lookahead)]
            predicted_change = sum(
                np.vdot(delta, g + m / (2 * lr) * delta)
                for delta, m, g in zip(deltas, preconditioners, grads)
            )
            if compute_loss_and_errors(*params)[0] <= loss + predicted_change + 1e-7:
                break
            lr /= 2
    embeddings, output, bias = params
    nonzero = embeddings.any(axis=1)
    bias = bias - mean @ embeddings @ output
    return SubwordModel(
        config.bucket_bits, bags.buckets[nonzero], embeddings[nonzero], output, bias
    )


def _logits(bags: "SubwordBags", bucket_logits: np.ndarray) -> np.ndarray:
    """Compute each text's logits relative to class 0. The output layer is linear, so it is applied before averaging."""
    relative_logits = [
        bags.average((column - bucket_logits[:, 0]).astype(float))
        for column in bucket_logits.T[1:]
    ]
    return np.column_stack([np.zeros(len(bags.sizes)), *relative_logits])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


class SubwordBags:
    """A sparse text-by-bucket matrix of relative n-gram frequencies, stored as text-to-word and word-to-bucket indices."""

    def __init__(self, texts: pa.Array, bucket_bits: int):
        tokens = pc.utf8_split_whitespace(texts)
        raw_words = tokens.flatten().dictionary_encode()
        words = pc.utf8_trim(
            pc.utf8_lower(raw_words.dictionary), punctuation
        ).dictionary_encode()
        self._text_of_use = pc.list_parent_indices(tokens).to_numpy()
        self._word_of_use = (
            words.indices.take(raw_words.indices).to_numpy().astype(np.intp)
        )
        self._word_of_gram, buckets = _hash_ngrams(words.dictionary, bucket_bits)
        self._texts = len(texts)
        self._words = len(words.dictionary)
        present = np.zeros(1 << bucket_bits, bool)
        present[buckets] = True
        self.buckets = np.flatnonzero(present)
        self._column_of_gram = (np.cumsum(present) - 1)[buckets]
        self.sizes = np.maximum(
            self._sum_over_words(
                np.bincount(self._word_of_gram, minlength=self._words)
            ),
            1,
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over each text's n-grams. The values must be in the same order as `buckets`."""
        word_values = np.bincount(
            self._word_of_gram, bucket_values[self._column_of_gram], self._words
        )
        return self._sum_over_words(word_values) / self.sizes

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `average`, which backpropagates gradients from texts to buckets."""
        word_values = np.bincount(
            self._word_of_use,
            (text_values / self.sizes)[self._text_of_use],
            self._words,
        )
        return np.bincount(
            self._column_of_gram, word_values[self._word_of_gram], len(self.buckets)
        )

    def _sum_over_words(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._text_of_use, word_values[self._word_of_use], self._texts
        )


def _hash_ngrams(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram. Words are padded with a space on both sides."""
    word_indices = [np.empty(0, np.int32)]
    buckets = [np.empty(0, np.int32)]
    for offset in range(0, len(words), _WORD_BATCH_SIZE):
        batch = words[offset : offset + _WORD_BATCH_SIZE]
        padded = f" {'  '.join(batch.to_numpy(zero_copy_only=False))} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        char_to_word = np.repeat(
            np.arange(offset, offset + len(batch), dtype=np.int32),
            pc.utf8_length(batch).to_numpy() + 2,
        )
        hashes = code_points.astype(np.uint64) * _HASH_MULTIPLIER
        for size in range(2, max(NGRAM_SIZES) + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                valid_starts = np.flatnonzero(
                    char_to_word[: len(hashes)] == char_to_word[size - 1 :]
                )
                word_indices.append(char_to_word[valid_starts])
                buckets.append(
                    (hashes[valid_starts] >> np.uint64(64 - bucket_bits)).astype(
                        np.int32
                    )
                )
    return np.concatenate(word_indices, dtype=np.intp), np.concatenate(buckets)
