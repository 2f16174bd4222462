"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from folioguard.llm.line_dedup import drop_repeated_lines
from folioguard.llm.mixing import mix_sources, apply_mix
from folioguard.llm.near_duplicates import drop_near_duplicates
from folioguard.llm.quality import drop_low_quality, fit_quality
from folioguard.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    packing_manifest,
    training_labels,
)
from folioguard.llm.steps import store
from folioguard.llm.tables import read_corpus_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is scored as empty; with no labels, all rows are kept."""
    return drop_low_quality(
        docs, fit_quality(docs, training_labels(spark, sf_dir, "quality")), MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left empty. Null and blank texts are kept."""
    return _with_lengths(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (word 5-gram similarity >= 0.8). Null and blank texts are kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with at most two copies of each. Texts with no words are dropped."""
    return _with_lengths(apply_mix(docs, mix_sources(docs, SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. Returns one row per document segment."""
    return packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
