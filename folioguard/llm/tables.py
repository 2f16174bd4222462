"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from folioguard.sources.tables import repartition_if_few_files, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a corpus table with its declared schema.

    Set ``spread`` to repartition a table with few files before expensive per-row work.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    return repartition_if_few_files(df, path) if spread else df
