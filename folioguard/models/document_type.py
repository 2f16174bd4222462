"""Classify a document's type from its text so it can be routed without calling a hosted model."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
)

from folioguard.functions.columns import string_array
from folioguard.functions.fields import DOCUMENT_TYPES

# Ties resolve to class 0, so a classifier with no training data predicts 'Other'.
CLASSES = tuple(reversed(DOCUMENT_TYPES))
_FEATURE_COUNT = 1 << 13
_SMOOTHING = 0.05
_WORD = r"\p{L}++"


@dataclass(frozen=True)
class DocumentTypeClassifier:
    """Bag-of-words Naive Bayes classifier that ignores document layout.

    Term frequencies are binary, so repeated prose common to all types cannot outweigh titles and field labels.
    Training is a single aggregation of integer counts, so it is deterministic and robust to label noise.
    """

    model: NaiveBayesModel

    @classmethod
    def train(cls, corpus: DataFrame) -> "DocumentTypeClassifier":
        """Train on documents with a non-null ``parsed_text`` and a known ``doc_type``."""
        labelled = corpus.where(
            isnotnull("parsed_text") & col("doc_type").isin(*CLASSES)
        )
        examples = labelled.select(
            "parsed_text",
            (array_position(string_array(CLASSES), col("doc_type")) - 1).alias("label"),
        )
        # Add one empty example per class to keep class indices aligned when a type is missing from the corpus.
        placeholders = corpus.sparkSession.range(0, len(CLASSES), 1, 1).selectExpr(
            "'' AS parsed_text", "id AS label"
        )
        features = _with_features(examples.unionByName(placeholders), "parsed_text")
        return cls(
            NaiveBayes(
                smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
            ).fit(features)
        )

    @classmethod
    def load(cls, path: str) -> "DocumentTypeClassifier":
        """Load a classifier written by ``save``."""
        return cls(NaiveBayesModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        self.model.save(path)

    def classify(self, documents: DataFrame, text_col: str = "full_text") -> DataFrame:
        """Add a ``predicted_type`` column without a shuffle."""
        predictions = self.model.transform(_with_features(documents, text_col))
        label = string_array(CLASSES)[col("prediction").cast("int")]
        return predictions.select(*documents.columns, label.alias("predicted_type"))


def _with_features(documents: DataFrame, text_col: str) -> DataFrame:
    lower_text = lower(coalesce(text_col, lit("")))
    terms = documents.withColumn("terms", regexp_extract_all(lower_text, lit(_WORD), 0))
    return HashingTF(
        numFeatures=_FEATURE_COUNT, binary=True, inputCol="terms", outputCol="features"
    ).transform(terms)
