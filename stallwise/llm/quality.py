"""A document quality classifier based on supervised subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words,
word bigrams and character n-grams are hashed into an embedding table, a document is represented by
its mean embedding, and a softmax layer predicts the label. Shards of the labelled documents are
trained in parallel with stochastic gradient descent, and their parameters are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm.batches import (
    HASH_MULTIPLIER,
    limit_batch_bytes,
    mix_hashes,
    split_words,
    slice_texts_by_bytes,
    hash_words,
)
from stallwise.llm.expressions import sanitised_text
from stallwise.llm.tables import deduplicate_by_id, temporary_tables

_BUCKET_BITS = 18
_DIMENSIONS = 8
_CHAR_NGRAM_SIZES = (2, 3, 4)
# A word has about twenty subwords but only one bigram, so bigrams are upweighted.
_BIGRAM_WEIGHT = 4
_SLICE_BYTES = 2**20

_ROWS_PER_SHARD = 2048
_EPOCHS = 8
# Small shards train for extra epochs to reach this many steps.
_MIN_STEPS = 4000
_LEARNING_RATE = 30.0
# The output layer gets a full update every step; embedding updates are scaled by feature frequency.
_OUTPUT_LEARNING_RATE = 0.05
# Parameters are averaged on the executors in this many parts, and only the mean is collected.
_PARAMETER_PARTS = 64
_PART_SCHEMA = "part long, parameters binary"


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the softmax weights and biases for labels 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability of label 1 for each row's full ``text``.

        Null, empty and blank texts have no features, so their score depends only on the biases.
        """
        # Mean pooling commutes with the linear output layer, so precompute one margin per bucket.
        margins = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        broadcast_margins = spark.sparkContext.broadcast(margins)
        bias = float(self.biases[1] - self.biases[0])

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margin = np.full(len(texts), bias)
            for rows in slice_texts_by_bytes(texts, _SLICE_BYTES):
                margin[rows] += _mean_per_text(
                    _extract_features(texts[rows]), broadcast_margins.value
                )
            return pa.array(np.exp(-np.logaddexp(0, -margin)))

        limit_batch_bytes(spark)
        return quality_score(sanitised_text())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 16_384, seed: int = 0
) -> QualityModel:
    """Fit a model of ``labels.quality`` on the full text of up to ``max_rows`` labelled documents.

    Documents are sampled by a hash of ``doc_id``, so the model does not depend on partitioning.
    Labels other than 0 and 1, conflicting labels and null ids are excluded from training.
    Rows are deduplicated by id, and other columns are ignored. Without any training data,
    the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_hash = F.xxhash64("doc_id", F.lit(seed))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (*_bag_of_features(batch["text"][row : row + 1]), int(label))
            for batch in batches
            for row, label in enumerate(batch["label"].to_pylist())
        ]
        if examples:
            parts = [
                part.tobytes()
                for part in np.array_split(_train_sgd(examples, seed), _PARAMETER_PARTS)
            ]
            yield pa.record_batch(
                {"part": range(_PARAMETER_PARTS), "parameters": parts}
            )

    with temporary_tables(docs.sparkSession) as store:
        sampled_labels = valid_labels.orderBy(sample_hash, "doc_id").limit(max_rows)
        sample = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = deduplicate_by_id(store(sample)).withColumn("text", sanitised_text())
        n_shards = max(1, math.ceil(sample.count() / _ROWS_PER_SHARD))
        averaged_parts = (
            sample.repartitionById(n_shards, F.pmod(sample_hash, n_shards).cast("int"))
            .sortWithinPartitions("doc_id")
            .mapInArrow(train_shard, _PART_SCHEMA)
            .groupBy("part")
            .applyInArrow(_average_parameters, _PART_SCHEMA)
            .collect()
        )
    parts = [
        np.frombuffer(row.parameters, np.float32) for row in sorted(averaged_parts)
    ]
    return QualityModel(
        *_unpack_parameters(np.concatenate(parts or [_initial_parameters(seed)]))
    )


def _average_parameters(shards: pa.Table) -> pa.Table:
    """Average one part of the parameters across shards, sorting so shuffle order has no effect."""
    shard_parameters = [
        np.frombuffer(blob, np.float32)
        for blob in sorted(shards["parameters"].to_pylist())
    ]
    return pa.table(
        {
            "part": shards["part"][:1],
            "parameters": [np.mean(shard_parameters, axis=0).tobytes()],
        }
    )


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Subword features are computed once per distinct word."""

    subwords: np.ndarray
    word_of_subword: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    words_per_text: np.ndarray


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix_hashes(hashes) >> (64 - _BUCKET_BITS)).astype(np.int32)


def _extract_features(texts: pa.Array) -> _Features:
    vocabulary, words, counts = split_words(texts)
    hashes = hash_words(vocabulary)
    word_ids = np.arange(len(vocabulary), dtype=np.int32)
    subwords = [_hash_to_bucket(hashes)]
    word_of_subword = [word_ids]

    # Pad each word with spaces so that n-grams can distinguish word boundaries from the interior.
    padded = " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
    word_of_char = np.repeat(word_ids, pc.utf8_length(vocabulary).to_numpy() + 2)
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)[
        : len(word_of_char)
    ]
    ngram_hashes = code_points.astype(np.uint64)
    for offset in range(1, max(_CHAR_NGRAM_SIZES)):
        ngram_hashes = ngram_hashes[:-1] * HASH_MULTIPLIER + code_points[offset:]
        if offset + 1 in _CHAR_NGRAM_SIZES:
            within_word = word_of_char[:-offset] == word_of_char[offset:]
            subwords.append(_hash_to_bucket(ngram_hashes[within_word]))
            word_of_subword.append(word_of_char[offset:][within_word])

    # Each word forms a bigram with the previous word. All repeated-word bigrams share one bucket,
    # so repetition is detected even for words not seen in training.
    current = hashes[words]
    previous = np.roll(current, 1)
    previous[(np.cumsum(counts) - counts)[counts > 0]] = 0
    bigrams = _hash_to_bucket(
        (previous * HASH_MULTIPLIER - current) * (previous != current)
    )
    return _Features(
        np.concatenate(subwords),
        np.concatenate(word_of_subword),
        words,
        bigrams,
        counts,
    )


def _mean_per_text(features: _Features, bucket_values: np.ndarray) -> np.ndarray:
    """Return the weighted mean of ``bucket_values`` over the features of each text."""
    subwords, word_of_subword, words, bigrams, counts = features
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    sums = (
        np.bincount(word_of_subword, bucket_values[subwords])[words]
        + _BIGRAM_WEIGHT * bucket_values[bigrams]
    )
    weights = np.bincount(word_of_subword)[words] + _BIGRAM_WEIGHT
    sums, weights = (
        np.bincount(text_of_word, values, len(counts)) for values in (sums, weights)
    )
    return sums / np.maximum(weights, 1)


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of one text and their relative frequencies."""
    subwords, word_of_subword, words, bigrams, _ = _extract_features(text)
    buckets, inverse = np.unique(
        np.concatenate([subwords, bigrams]), return_inverse=True
    )
    counts = np.concatenate(
        [np.bincount(words)[word_of_subword], np.full(len(bigrams), _BIGRAM_WEIGHT)]
    )
    return buckets, (np.bincount(inverse, counts) / max(counts.sum(), 1)).astype(
        np.float32
    )


def _unpack_parameters(
    parameters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the embeddings, weights and biases as views of the flat parameter array."""
    embeddings, weights, biases = np.split(parameters, [-2 * _DIMENSIONS - 2, -2])
    return embeddings.reshape(-1, _DIMENSIONS), weights.reshape(_DIMENSIONS, 2), biases


def _initial_parameters(seed: int) -> np.ndarray:
    """Return zero embeddings and random weights. Shards must start identically to be averaged."""
    parameters = np.zeros((2**_BUCKET_BITS + 2) * _DIMENSIONS + 2, np.float32)
    weights = _unpack_parameters(parameters)[1]
    weights[:] = np.random.default_rng(seed).normal(size=weights.shape)
    return parameters


def _train_sgd(
    examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int
) -> np.ndarray:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    parameters = _initial_parameters(seed)
    embeddings, weights, biases = _unpack_parameters(parameters)
    rng = np.random.default_rng(seed)
    epochs = max(_EPOCHS, math.ceil(_MIN_STEPS / len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])

    for step, index in enumerate(order):
        buckets, frequencies, label = examples[index]
        active_embeddings = embeddings.take(buckets, axis=0)
        mean = frequencies @ active_embeddings
        logits = mean @ weights + biases
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= 1 - step / len(order)
        embeddings[buckets] = active_embeddings - np.outer(
            frequencies, _LEARNING_RATE * (weights @ error)
        )
        weights -= np.outer(mean, _OUTPUT_LEARNING_RATE * error)
        biases -= _OUTPUT_LEARNING_RATE * error
    return parameters
