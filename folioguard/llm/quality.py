"""A k-nearest-neighbours document quality classifier in a latent semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from folioguard.llm.examples import labelled_sample
from folioguard.llm.words import (
    WordBatch,
    bare,
    distinct,
    hash_strings,
    to_list_array,
    map_texts,
    mix64,
    split_words,
)

# Sizes of the term vector's feature blocks: hashed words, hashed word shapes, word lengths and text length.
WORD_TERMS = 256
SHAPE_TERMS = 128
LENGTH_TERMS = 16
SIZE_TERMS = 12
# Weight of the text length block relative to each of the other blocks.
SIZE_WEIGHT = 0.1
# Number of documents per matrix multiplication against the training examples.
BLOCK_ROWS = 256
# Unit vectors are quantized to multiples of 1 / scale. This makes their dot products exact, so a document's score
# does not depend on which batch it is in.
_QUANTIZATION_SCALE = 2048
_MODEL_SCHEMA = "projection array<array<double>>, examples array<array<double>>, labels array<double>"
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))


@dataclass(frozen=True)
class QualityModel:
    """The projection from term vectors to the latent space, with the training examples' embeddings and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def from_terms(
        cls, terms: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
    ) -> "QualityModel":
        """Build a model that projects onto the top right singular vectors of the training term matrix."""
        _, eigenvectors = np.linalg.eigh((terms.T @ terms).astype(np.float64))
        projection = eigenvectors[:, -dimensions:].copy()
        return cls(
            projection,
            _embed(terms, projection),
            labels.astype(np.float64),
            min(neighbours, len(labels)),
        )

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project term vectors into the latent space and normalize them to unit length."""
        return _embed(terms, self.projection)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of positive labels among each text's nearest neighbours, weighted by cosine similarity."""
        if not self.neighbours:
            return np.full(len(texts), 0.5)
        embeddings = self.embed(term_vectors(texts))
        return np.concatenate(
            [
                self._vote(embeddings[start : start + BLOCK_ROWS])
                for start in range(0, len(embeddings), BLOCK_ROWS)
            ]
        )

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        similarities = embeddings @ self.examples.T
        kth_similarity = np.partition(similarities, -self.neighbours, axis=1)[
            :, -self.neighbours
        ]
        row_indices, neighbour_indices = np.nonzero(
            similarities >= kth_similarity[:, None]
        )
        weights = vote_weight(
            similarities[row_indices, neighbour_indices].astype(np.float64)
        )
        return np.bincount(
            row_indices, weights * self.labels[neighbour_indices]
        ) / np.bincount(row_indices, weights)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 32,
    neighbours: int = 9,
) -> QualityModel:
    """Fit the model on the full text of a ``labelled_sample`` of at most ``max_examples`` documents.

    Training runs in a single task, and only the model is collected to the driver. Its size is bounded by
    ``max_examples`` times ``dimensions``. All examples tied with the k-th nearest neighbour (k = ``neighbours``) vote.
    With no training examples, every text scores 0.5.
    """

    def fit_model(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by("doc_id")
        model = QualityModel.from_terms(
            _to_matrix(sorted_examples["terms"]),
            sorted_examples["label"].to_numpy(),
            dimensions,
            neighbours,
        )
        model_arrays = {
            "projection": model.projection,
            "examples": model.examples,
            "labels": model.labels,
        }
        return pa.table(
            {name: [array.tolist()] for name, array in model_arrays.items()}
        )

    terms = map_texts(
        col("text"),
        lambda texts: to_list_array(term_vectors(texts), np.float32),
        "array<float>",
    )
    sample_df = labelled_sample(documents, labels, max_examples).select(
        "doc_id", "label", terms.alias("terms")
    )
    model_table = sample_df.groupBy().applyInArrow(fit_model, _MODEL_SCHEMA).toArrow()
    if not len(model_table):
        return QualityModel(
            np.zeros((0, dimensions)),
            np.zeros((0, dimensions)),
            np.zeros(0),
            neighbours=0,
        )
    projection, embeddings, example_labels = (
        column[0].values for column in model_table.columns
    )
    num_neighbours = min(neighbours, len(example_labels))
    return QualityModel(
        _to_matrix(projection),
        _to_matrix(embeddings).astype(np.float32),
        example_labels.to_numpy(),
        num_neighbours,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] for each row's full ``text``. Null is treated as empty; other columns pass through."""
    return documents.withColumn("score", _score(documents.sparkSession, model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, with their columns unchanged."""
    return documents.where(_score(documents.sparkSession, model) >= min_score)


def vote_weight(similarities: np.ndarray) -> np.ndarray:
    """Weight neighbours by inverse squared cosine distance, smoothed so that a duplicate does not get all the weight."""
    return 1 / (1.05 - similarities) ** 2


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square roots of its relative term frequencies.

    Formatting signals low quality as much as vocabulary does, so the features also include word shapes (such as "Aa,"
    or "A!!"), word lengths, consecutive duplicate words and repeated trigrams.
    """
    words = split_words(texts)
    normalized_words = bare(words.vocabulary)
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)

    def count_terms(term_indices: np.ndarray, num_terms: int) -> np.ndarray:
        flat_indices = (
            words.owners * num_terms + term_indices.astype(np.int64)[words.codes]
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_terms).reshape(
            -1, num_terms
        )

    num_distinct_trigrams = _count_distinct_trigrams(words)
    equals_next_word = (words.codes == np.roll(words.codes, -1)) & (
        words.following() > 0
    )
    feature_blocks = [
        count_terms(hash_strings(normalized_words) % WORD_TERMS, WORD_TERMS),
        count_terms(hash_strings(shapes) % SHAPE_TERMS, SHAPE_TERMS),
        count_terms(
            np.minimum(pc.utf8_length(normalized_words).to_numpy(), LENGTH_TERMS - 1),
            LENGTH_TERMS,
        ),
        np.column_stack(
            [
                num_distinct_trigrams,
                words.counts - num_distinct_trigrams,
                np.bincount(words.owners[equals_next_word], minlength=len(texts)),
            ]
        ),
    ]
    frequencies = np.hstack(feature_blocks) / np.maximum(words.counts, 1)[:, None]
    # Interpolate the text length between the two nearest power-of-two bins.
    log_lengths = np.minimum(np.log2(words.counts + 1), SIZE_TERMS - 1)
    size_features = np.maximum(
        1 - np.abs(log_lengths[:, None] - np.arange(SIZE_TERMS)), 0
    )
    return np.sqrt(np.hstack([frequencies, size_features * SIZE_WEIGHT])).astype(
        np.float32
    )


def _count_distinct_trigrams(words: WordBatch) -> np.ndarray:
    """Count the distinct word trigrams in each text, including the two truncated ones at its end."""
    codes = words.codes.astype(np.uint64) + np.uint64(1)
    remaining_counts = words.following()
    trigram_hashes = mix64(words.owners.astype(np.uint64))
    for offset in range(3):
        trigram_hashes = mix64(
            trigram_hashes + np.roll(codes, -offset) * (remaining_counts >= offset)
        )
    return np.array(
        [
            len(distinct(text_hashes))
            for text_hashes in np.split(trigram_hashes, np.cumsum(words.counts)[:-1])
        ]
    )


def _to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _embed(terms: np.ndarray, projection: np.ndarray) -> np.ndarray:
    embeddings = terms @ projection
    norms = np.maximum(np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-12)
    return (
        np.round(embeddings / norms * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    ).astype(np.float32)


def _score(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    return map_texts(
        col("text"),
        lambda texts: pa.array(QualityModel(**broadcast_model.value).score(texts)),
        "double",
    )
