"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from folioguard.llm.examples import labelled_sample
from folioguard.llm.steps import store
from folioguard.llm.words import (
    bare,
    distinct,
    hash_strings,
    map_texts,
    group_by_text,
    mix64,
    split_words,
    sanitize_text,
)

# Each feature combines a word with the words at these offsets after it: a unigram, a bigram and two skip-grams.
GRAMS = ((), (1,), (2,), (3,))
# Stems are also emitted as unigrams so that weights generalize across inflections. Suffixes of each of these
# lengths are stripped, and training selects the predictive stems.
ENDING_LETTERS, MIN_STEM_LETTERS = (1, 2, 3, 4), 3
# Approximate upper bounds on the training data per task.
SHARD_EXAMPLES = 8192
SHARD_BYTES = 12 << 20
_BIAS, _AGAIN = 0, 1
# The model is sparse, so prefiltering on the leading hash bits skips the binary search for most zero-weight features.
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for the FTRL-Proximal optimizer.

    Attributes:
        alpha, beta: The per-feature learning rate is ``alpha / (beta + grad_norm)``, where ``grad_norm`` is the square
            root of the sum of the feature's squared gradients.
        l1, l1_growth: A feature's weight is zero while its linear accumulator is below ``l1 + l1_growth * grad_norm``.
            Noise grows with ``grad_norm``, so the second term keeps frequent non-toxic words out of the model.
        toxic_weight: Class weight of toxic examples relative to non-toxic ones, as they are rare and costly to miss.
        min_examples: Minimum document frequency within a shard for a feature to be trained.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 2.0
    l1_growth: float = 2.5
    l2: float = 0.1
    epochs: int = 8
    toxic_weight: float = 3.0
    min_examples: int = 2

    def learn(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Train on ``examples``, each an array of distinct feature indices, and return the weights.

        Index 0 is the bias. All other weights are non-negative, so benign text cannot offset toxic content.
        """
        linear_acc = np.zeros(num_features)
        squared_grad_acc = np.zeros(num_features)

        def compute_weights(indices: np.ndarray) -> np.ndarray:
            linear = linear_acc[indices]
            grad_norm = np.sqrt(squared_grad_acc[indices])
            thresholded = np.where(
                indices == _BIAS,
                linear,
                np.maximum(linear - self.l1 - self.l1_growth * grad_norm, 0),
            )
            return thresholded / ((self.beta + grad_norm) / self.alpha + self.l2)

        for epoch in range(self.epochs):
            for example_index in np.random.default_rng(epoch).permutation(
                len(examples)
            ):
                indices = examples[example_index]
                weights = compute_weights(indices)
                old_squared_sum = squared_grad_acc[indices]
                probability = _sigmoid(weights.sum())
                gradient = (
                    (probability - 1) * self.toxic_weight
                    if labels[example_index]
                    else probability
                )
                squared_grad_acc[indices] = new_squared_sum = (
                    old_squared_sum + gradient**2
                )
                linear_acc[indices] += (
                    np.sqrt(new_squared_sum) - np.sqrt(old_squared_sum)
                ) / self.alpha * weights - gradient
        return compute_weights(np.arange(num_features))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: feature hashes in ascending order, their nonzero weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[_prefilter_slots(self.features)] = True
        feature_sets = _feature_sets(
            texts, lambda hashes: np.flatnonzero(prefilter[_prefilter_slots(hashes)])
        )
        return _sigmoid(
            self.bias
            + np.array(
                [
                    self.weights[
                        _lookup_feature_indices(self.features, feature_set)
                    ].sum()
                    for feature_set in feature_sets
                ]
            )
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    learner: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit the model on the full text of a ``labelled_sample`` of at most ``max_examples`` documents.

    The sample is split into shards, tasks train on each shard independently, and the weights are averaged. With no
    training examples, every text scores 0.5.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        features, examples = _index_features(
            shard["text"].combine_chunks(), learner.min_examples
        )
        weights = learner.learn(examples, shard["label"].to_numpy(), len(features))
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {
                "feature": features[nonzero_indices].view(np.int64),
                "weight": weights[nonzero_indices] * len(shard) / num_examples,
            }
        )

    sample_df = store(
        labelled_sample(documents, labels, max_examples).withColumn(
            "text", sanitize_text(col("text"))
        )
    )
    num_examples, total_bytes = sample_df.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    num_shards = max(
        1,
        math.ceil(num_examples / SHARD_EXAMPLES),
        math.ceil(total_bytes / SHARD_BYTES),
    )
    sharded_df = sample_df.withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(num_shards))
    )
    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        fit_shard, "feature bigint, weight double"
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    mean_weight = F.sum(col("weight").cast("decimal(18, 12)")).cast("double")
    model_table = (
        shard_weights_df.groupBy("feature").agg(mean_weight.alias("weight")).toArrow()
    )
    features = model_table["feature"].to_numpy().view(np.uint64)
    weights = model_table["weight"].to_numpy()
    sort_indices = np.argsort(features)[np.count_nonzero(features == _BIAS) :]
    return ToxicityModel(
        features[sort_indices],
        weights[sort_indices],
        float(weights[features == _BIAS].sum()),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for each row's full ``text``. Null is treated as empty; other columns pass through."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    score = map_texts(
        col("text"),
        lambda texts: pa.array(ToxicityModel(**broadcast_model.value).score(texts)),
        "double",
    )
    return documents.withColumn("score", score)


def _hash_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and text indices of all occurrences of each stem, n-gram and skip-gram type."""
    words = split_words(texts)
    normalized_words = bare(words.vocabulary)
    word_lengths = pc.utf8_length(normalized_words).to_numpy()[words.codes]
    for suffix_length in ENDING_LETTERS:
        has_stem = word_lengths >= suffix_length + MIN_STEM_LETTERS
        stem_hashes = hash_strings(
            pc.utf8_slice_codeunits(normalized_words, 0, -suffix_length)
        )
        yield stem_hashes[words.codes[has_stem]], words.owners[has_stem]
    word_hashes = hash_strings(normalized_words)[words.codes]
    remaining_counts = words.following()
    for offsets in GRAMS:
        gram_hashes = word_hashes
        for offset in offsets:
            gram_hashes = mix64(gram_hashes + np.uint64(offset)) + np.roll(
                word_hashes, -offset
            )
        is_complete = remaining_counts >= max(offsets, default=0)
        yield gram_hashes[is_complete], words.owners[is_complete]


def _feature_sets(
    texts: pa.Array, selector: Callable = lambda hashes: slice(None)
) -> list[np.ndarray]:
    """Return each text's sorted feature hashes: one per selected n-gram, plus a repeat feature if it recurs."""
    hashes_by_type = []
    for hashes, text_indices in _hash_grams(texts):
        selected = selector(hashes)
        hashes_by_type.append(
            group_by_text(hashes[selected], text_indices[selected], len(texts))
        )
    sorted_hashes = (
        np.sort(np.concatenate(parts)) for parts in zip(*hashes_by_type, strict=True)
    )
    # A repeat feature differs from its base feature only in the lowest bit, so both share a prefilter slot.
    return [
        distinct(
            np.append(grams, grams[1:][grams[1:] == grams[:-1]] ^ np.uint64(_AGAIN))
        )
        for grams in sorted_hashes
    ]


def _index_features(
    texts: pa.Array, min_examples: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted feature hashes and each text's indices into them.

    Includes the bias and every feature that occurs in at least ``min_examples`` texts.
    """
    batches = (
        _feature_sets(texts[start : start + 256]) for start in range(0, len(texts), 256)
    )
    feature_sets = [
        np.append(np.uint64(_BIAS), feature_set)
        for batch in batches
        for feature_set in batch
    ]
    all_hashes = np.concatenate(feature_sets)
    all_hashes.sort()
    shifted_hashes = all_hashes[min_examples - 1 :]
    features = distinct(
        np.append(
            shifted_hashes[shifted_hashes == all_hashes[: len(shifted_hashes)]],
            np.uint64(_BIAS),
        )
    )
    return features, [
        _lookup_feature_indices(features, feature_set) for feature_set in feature_sets
    ]


def _lookup_feature_indices(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of ``hashes`` in the sorted ``features`` array, skipping any that are not found."""
    indices = np.searchsorted(features, hashes)
    in_bounds = indices < len(features)
    return indices[in_bounds][features[indices[in_bounds]] == hashes[in_bounds]]


def _prefilter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)


def _sigmoid(logit):
    return 0.5 + 0.5 * np.tanh(logit / 2)
