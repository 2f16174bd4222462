"""Schemas of the input tables, with batch and streaming readers.

Each table is stored as the Parquet file or directory ``<folder>/<name>.parquet``.
"""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from folioguard.sources.files import MAX_FILE_AGE
from folioguard.sources.folders import iter_entries

TABLE_SCHEMAS = {
    "access_audit": """
        event_id bigint, event_time timestamp, user_identity struct<email: string>, action_name string,
        request_params map<string, string>, response struct<status_code: int>, logged_at timestamp""",
    "client_documents": """
        doc_id string, doc_type string, client_name string, client_email string, client_phone string,
        jurisdiction string, instrument_type string, reference_number string, sensitivity string,
        compliance_status string, extracted_value decimal(15,2), extraction_date date,
        confidence_score decimal(5,2)""",
    "entitlements": "user_email string, persona string, jurisdiction string",
    "raw_documents": "file_path string, file_modified_at timestamp, file_size_bytes bigint, content binary",
    "service_replies": """
        reply_id bigint, file_path string, file_modified_at timestamp, parsed_at timestamp,
        parsed_result string, prompt_uri string, extracted_at timestamp,
        extraction_result struct<response: string, error_message: string>""",
    "extracted_entities": """
        file_path string, full_text string, doc_type string, fund_name string, isin string, risk_rating int,
        ongoing_charges string, doc_date string, client_name string, jurisdiction string,
        compliance_status string, extraction_error string, page_count int, parsed_at timestamp,
        extracted_at timestamp""",
    "eval_test_corpus": "doc_id string, doc_type string, parsed_text string, expected_facts string",
    "eval_responses": """
        response_id bigint, prompt_name string, prompt_version bigint, doc_id string, requested_at timestamp,
        response string, error_message string,
        verdicts array<struct<scorer: string, verdict: string, score: double, rationale: string>>""",
    "prompt_versions": """
        prompt_name string, prompt_version bigint, template string, commit_message string,
        tags map<string, string>, created_at timestamp""",
    "prompt_aliases": """
        move_id bigint, prompt_name string, alias_name string, prompt_version bigint, changed_at timestamp,
        actor string""",
    "prompt_cicd_audit": """
        decided_at timestamp, prompt_name string, staging_version bigint, production_version bigint,
        staging_correctness double, staging_guidelines double, production_correctness double,
        decision string, reason string""",
    "quality_gate_history": """
        eval_timestamp timestamp, num_records bigint, avg_correctness double, avg_guidelines double,
        correctness_threshold double, guidelines_threshold double, gate_passed boolean""",
}

# The catalog that holds every tenant's schema.
CATALOG = "main"
# Tables written by the document job and read by downstream jobs.
BRONZE_TABLE = "bronze_raw_documents"
SILVER_TABLE = "silver_parsed_documents"
PARSED_TABLE = "parsed_documents"
GOLD_TABLE = "gold_extracted_entities"

# A backfill commits its progress after this much input, so a failure reprocesses at most one micro-batch.
MAX_BATCH_BYTES = 1 << 40
# Files in this size range are worth processing in parallel, but are likely to be one unsplittable row group.
_REPARTITION_BYTES_RANGE = range(256 << 10, 128 << 20)
_REPARTITION_FILE_THRESHOLD = 32


def table_path(folder: str, table: str) -> str:
    """Return the path of a table under ``folder``."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. Set ``spread`` to parallelize expensive per-row work."""
    path = table_path(folder, table)
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    return repartition_if_few_files(df, path) if spread else df


def stream_table(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, with at most ``max_files`` files per micro-batch."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The file source accepts a single file only if its path is a glob pattern.
    pattern = table_path(folder, f"{{{table}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(maxFileAge=MAX_FILE_AGE, **rate_limit)
        .parquet(pattern)
    )


def repartition_if_few_files(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table of a few small files across all cores. Larger tables are returned without a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    sizes = [
        size
        for _, size in islice(
            iter_entries(df.sparkSession, path),
            min(parallelism, _REPARTITION_FILE_THRESHOLD),
        )
    ]
    should_repartition = (
        0 < len(sizes) < min(parallelism, _REPARTITION_FILE_THRESHOLD)
        and None not in sizes
        and max(sizes) in _REPARTITION_BYTES_RANGE
    )
    return df.repartition(parallelism) if should_repartition else df


def cast_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to a table's declared schema. In ANSI mode, an invalid cast fails the load."""
    table_schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    return df.select(
        *(col(field.name).cast(field.dataType.simpleString()) for field in table_schema)
    )


def describe_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return one row with a table's row, column and file counts, size and last modified time. Reads only metadata."""
    df = spark.read.parquet(table_path(folder, table))
    file_columns = ("file_path", "file_size", "file_modification_time")
    file_stats_df = df.groupBy(
        *(col(f"_metadata.{name}") for name in file_columns)
    ).count()
    return file_stats_df.agg(
        lit(table).alias("table_name"),
        coalesce(F.sum("count"), lit(0)).alias("num_rows"),
        lit(len(df.columns)).alias("num_columns"),
        count("*").alias("num_files"),
        coalesce(F.sum("file_size"), lit(0)).alias("size_bytes"),
        F.max("file_modification_time").alias("last_modified"),
    )
