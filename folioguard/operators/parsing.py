"""Text extraction from files using the built-in text and HTML parsers, a custom parser, or hosted parser replies.

Each operator adds ``well_formed``, ``full_text``, ``element_count``, ``page_count`` and ``parse_error``.
A malformed file produces an error value and never fails the job.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    try_validate_utf8,
    when,
)

from folioguard.functions.columns import let
from folioguard.functions.markup import html_elements, text_elements, text_page_count
from folioguard.functions.replies import parsed_document, parse_reply, reply_error
from folioguard.functions.text import has_extension
from folioguard.operators.inference import format_error
from folioguard.operators.relational import (
    latest_per_key,
    lookup_join,
    split_by_key_bitmap,
    union_all,
)
from folioguard.session import materialize

# Path and modification time together identify a file, so a new upload to a path is a new file.
FILE_KEY = ["file_path", "file_modified_at"]
MIN_TEXT_LENGTH = 50

# Takes a file's bytes and returns its text elements, in order, and its page count. It may raise.
Parser = Callable[[bytes], tuple[Sequence[str], int | None]]

_BUILT_IN_FORMATS = {
    "txt": (text_elements, text_page_count),
    "html": (html_elements, lambda html: lit(1)),
}


def filter_by_extension(files: DataFrame, *extensions: str) -> DataFrame:
    """Return the files matching any of the extensions, or all files if none are given."""
    return (
        files.where(has_extension(col("file_path"), *extensions))
        if extensions
        else files
    )


def deduplicate_files(
    files: DataFrame, existing_files: DataFrame | None = None
) -> DataFrame:
    """Return one row per file, excluding those in ``existing_files``.

    Duplicates are detected from keys alone, so the content of the remaining files is neither sorted nor shuffled.
    """
    keys = union_all(
        df.select(*FILE_KEY) for df in (files, existing_files) if df is not None
    )
    possible_duplicates, unique_files = split_by_key_bitmap(
        files, keys.groupBy(*FILE_KEY).count().where("count > 1"), FILE_KEY
    )
    deduplicated = possible_duplicates.dropDuplicates(FILE_KEY)
    return unique_files.unionByName(
        deduplicated
        if existing_files is None
        else deduplicated.join(existing_files, FILE_KEY, "left_anti")
    )


def parser_name(parser: Parser | None) -> Column:
    """Return the name of the parser that ``parse_documents`` uses for each file.

    A custom parser is identified by its ``name`` attribute, falling back to its qualified name.
    """
    func_or_class = parser if hasattr(parser, "__qualname__") else type(parser)
    name = (
        getattr(
            parser, "name", f"{func_or_class.__module__}:{func_or_class.__qualname__}"
        )
        if parser
        else "no parser"
    )
    return when(
        has_extension(col("file_path"), *_BUILT_IN_FORMATS), "built in"
    ).otherwise(name)


def parse_documents(
    files: DataFrame,
    parser: Parser | None = None,
    formats: Sequence[str] = tuple(_BUILT_IN_FORMATS),
) -> DataFrame:
    """Parse ``content`` according to the file extension and drop the binary column.

    The built-in ``formats`` are parsed in the JVM. Only the content of other files is passed to ``parser``;
    if no parser is given, those files get the error 'unsupported format'.
    """
    path = col("file_path")
    content = col("content")
    built_in_results = [
        when(
            has_extension(path, ext),
            _parse_utf8_content(content, *_BUILT_IN_FORMATS[ext]),
        )
        for ext in formats
    ]
    if parser is None:
        fallback = _failed_document(lit("unsupported format"))
    else:
        remaining_content = (
            when(~has_extension(path, *formats), content) if formats else content
        )
        files = files.withColumn(
            "_read", _parse_with_custom_parser(remaining_content, parser)
        )
        fallback = parsed_document(
            lit(True),
            *(col(f"_read.{field}") for field in ("elements", "pages", "error")),
        )
    return _with_document_fields(files, coalesce(*built_in_results, fallback)).drop(
        "content", "_read"
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Flatten the hosted parser's ``parsed_result`` (JSON string or variant). Failed parses are kept."""
    return _with_document_fields(
        replies, parse_reply(col("parsed_result").cast("string"))
    ).drop("parsed_result")


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest parse attempt for each file."""
    return latest_per_key(replies, FILE_KEY, ["reply_id"])


def has_text() -> Column:
    """Check whether a parsed document has enough text for extraction."""
    return length("full_text") > MIN_TEXT_LENGTH


def is_extractable() -> Column:
    """Check whether a document parsed without error and has enough text to justify a model call."""
    return isnull("parse_error") & has_text()


def find_unparsed_files(files: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the files with no successful parse stored, each with a reason: 'failed', 'changed' or 'new'."""
    counts = replies.groupBy(*FILE_KEY).agg(
        count("*").alias("attempts"),
        count(reply_error(col("parsed_result"))).alias("failures"),
    )
    # The counts are used twice, so materialize them to avoid a second scan of the reply text.
    attempts = materialize(counts).withColumn("is_stored", expr("attempts > failures"))
    path_status = attempts.groupBy("file_path").agg(
        bool_or("is_stored").alias("path_is_stored")
    )
    unparsed_files = files.join(attempts, FILE_KEY, "left").where(
        "is_stored IS NOT TRUE"
    )
    return lookup_join(unparsed_files, path_status, ["file_path"], "left").selectExpr(
        *FILE_KEY,
        "file_size_bytes",
        "coalesce(failures, 0) AS failed_attempts",
        "CASE WHEN failures > 0 THEN 'failed' WHEN path_is_stored THEN 'changed' ELSE 'new' END AS reason",
    )


def _with_document_fields(df: DataFrame, document: Column) -> DataFrame:
    # A generator parses once per row. With a projection, Spark would duplicate the parse expression in later filters.
    return df.select("*", inline(array(document)))


def _failed_document(error: Column) -> Column:
    return parsed_document(
        lit(True), lit(None).cast("array<string>"), lit(None).cast("int"), error
    )


def _parse_utf8_content(
    content: Column, extract_elements: Callable, count_pages: Callable
) -> Column:
    return let(
        try_validate_utf8(content.cast("string")),
        lambda text: when(
            text != "",
            parsed_document(
                lit(True),
                extract_elements(text),
                count_pages(text),
                lit(None).cast("string"),
            ),
        ).otherwise(
            _failed_document(
                when(isnull(text), "invalid UTF-8").otherwise("empty file")
            )
        ),
    )


def _parse_with_custom_parser(content: Column, parser: Parser) -> Column:
    def parse_file(data: bytes | None) -> dict:
        if not data:
            return {"error": "empty file"}
        try:
            elements, page_count = parser(data)
            # Convert here so that an unserializable result fails only this file rather than the whole batch.
            encoded_elements = [text.encode() for text in elements if text is not None]
            return {
                "elements": encoded_elements,
                "pages": pa.scalar(page_count, pa.int32()).as_py(),
            }
        except Exception as error:
            return {"error": format_error(error)}

    @arrow_udf("elements array<string>, pages int, error string")
    def parse_batch(batch: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {
                "elements": pa.list_(pa.string()),
                "pages": pa.int32(),
                "error": pa.string(),
            }
        )
        return pa.array([parse_file(data.as_py()) for data in batch], result_type)

    return parse_batch(content)
