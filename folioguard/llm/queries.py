"""Queries that apply the corpus operators to a directory of tables."""

import math
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, size, transform, when

from folioguard.llm.examples import is_held_out
from folioguard.llm.line_dedup import dedup_lines
from folioguard.llm.mixing import mix_sources
from folioguard.llm.near_duplicates import find_near_duplicates
from folioguard.llm.packing import pack_documents, tokenizer_file
from folioguard.llm.pseudonyms import pseudonymize
from folioguard.llm.quality import fit_quality, score_quality
from folioguard.llm.tables import read_corpus_table
from folioguard.llm.toxicity import fit_toxicity, score_toxicity
from folioguard.llm.vector_search import top_inner_products

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY, END_ID = "word_bpe_49k.json", 1
SECRET_CONF_KEY = "spark.folioguard.pseudonymSecret"
# This key is public, so use it only for pseudonymization demos.
DEMO_KEY = "demonstration"


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents", spread=True), shingle_words=2
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``spark.folioguard.pseudonymSecret``."""
    key = spark.conf.get(SECRET_CONF_KEY, DEMO_KEY).encode()
    pseudonymized_df = pseudonymize(
        read_corpus_table(spark, sf_dir, "documents", spread=True), key
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("pii_spans").alias("n_pii"), "pii_spans"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the held-out fold."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "toxic"),
    )
    return _predictions(
        score_toxicity(
            read_corpus_table(spark, sf_dir, "documents", spread=True), model
        ),
        MIN_TOXICITY,
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the held-out fold."""
    model = fit_quality(
        read_corpus_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )
    return _predictions(
        score_quality(
            read_corpus_table(spark, sf_dir, "documents", spread=True), model
        ),
        MIN_QUALITY,
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return packing_manifest(read_corpus_table(spark, sf_dir, "documents", spread=True))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    deduplicated_df = dedup_lines(read_corpus_table(spark, sf_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "n_lines", "removed_lines")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the corpus size."""
    return mix_sources(
        read_corpus_table(spark, sf_dir, "documents", spread=True), SOURCE_WEIGHTS
    ).documents


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    quantized_embedding = transform(
        col("embedding").cast("array<double>"),
        lambda value: when(F.abs(value) < math.inf, floor(256 * value)),
    )
    vectors_df = read_corpus_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantized_embedding.alias("embedding")
    )
    return top_inner_products(vectors_df.where("vec_id % 50 = 0"), vectors_df, k=5)


def training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` (aliased to ``label``), excluding the held-out fold."""
    labels_df = read_corpus_table(spark, sf_dir, "labels").where(
        ~is_held_out(col("doc_id"))
    )
    return labels_df.select("doc_id", col(label_col).alias("label"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` and replace each chunk's token ids with the CRC-32 of their little-endian uint32 encoding."""

    def compute_checksums(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(token_ids.values.to_numpy().astype("<u4"))
                for token_ids in chunks
            ],
            pa.int64(),
        )

    packed_df = pack_documents(documents, tokenizer_file(VOCABULARY), END_ID)
    return packed_df.withColumn(
        "ids", arrow_udf(compute_checksums, "bigint")("ids")
    ).withColumnRenamed("ids", "ids_crc32")


def _predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )
