"""Sampling and train/test splitting of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def is_held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document belongs to the held-out test fold."""
    return crc32(doc_id.cast("string")) % num_folds == 0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_examples`` rows of ``doc_id``, ``label`` and ``text``.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1, or with no matching document, are
    ignored. Rows are deduplicated by ``doc_id``, keeping the highest label and the first text in sort order.
    """
    valid_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
