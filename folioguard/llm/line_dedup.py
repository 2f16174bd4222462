"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions."""

import math
import random
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    encode,
    explode,
    expr,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    ltrim,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from folioguard.functions.columns import is_true, let, named_struct
from folioguard.llm.linking import link_buckets
from folioguard.llm.steps import hash_join, prefiltered_join, store, store_counting

_WHITESPACE_CHARS = " \t\n\v\f\r"
# Shingles per row in the signature aggregation. Each block needs only one lookup of its line's aggregation buffer.
_BLOCK = 16
# Exclusive upper bound on hash shifts, which leaves at least 24 bits to distinguish shingles.
_SHIFTS = 40
# Expected number of shingles per line that hash below the ceiling used in the first MinHash pass.
_UNDER_CEILING = 12


def dedup_lines(
    documents: DataFrame,
    shingle_chars: int = 8,
    threshold: float = 0.8,
    bands: int = 10,
    band_rows: int = 4,
) -> DataFrame:
    """Deduplicate similar lines across the corpus, keeping the first of each cluster by ``doc_id`` and position.

    Returns the input rows with ``text`` rewritten and with ``n_lines`` and ``removed_lines`` added, overwriting any
    existing columns with those names. Other columns pass through.

    Text is split on line feeds. Two lines match if their character shingle sets meet the Jaccard threshold, and
    clusters are the connected components of the matches. Candidates come from MinHash LSH and are verified on the
    full sets. With the default bands, recall is 99.5% at similarity 0.8, 99.998% at 0.9, and 100% for identical lines.
    A line shorter than a shingle only matches identical lines, and a character above U+FFFF counts as two.

    Blank lines are always kept. A text with all lines removed becomes empty. A null text has no lines and stays null.
    Rows with a null id are skipped and pass through unchanged. Rows that share an id are treated as one document and
    keep the same line numbers.
    """
    rewritten = _rewrite_documents(
        documents, shingle_chars, threshold, bands, band_rows
    )
    with_counts = (
        col("row")
        .withField("n_lines", col("n_lines"))
        .withField("removed_lines", col("removed_lines"))
    )
    return rewritten.select(with_counts.alias("row")).select("row.*")


def drop_repeated_lines(
    documents: DataFrame,
    shingle_chars: int = 8,
    threshold: float = 0.8,
    bands: int = 10,
    band_rows: int = 4,
) -> DataFrame:
    """Like ``dedup_lines``, but return only the input columns and drop documents that deduplication leaves blank."""
    rewritten = _rewrite_documents(
        documents, shingle_chars, threshold, bands, band_rows
    )
    return rewritten.where("NOT is_emptied").select("row.*")


def shingle_set(line: Column, width: int) -> Column:
    """Return the distinct 64-bit hashes of a line's ``width``-character shingles."""

    def hash_shingles(units: Column) -> Column:
        starts = sequence(lit(1), _last_shingle_start(units, width), lit(2))
        return transform(starts, lambda start: _hash_shingle(units, start, width))

    return array_distinct(let(_code_units(line), hash_shingles))


def _rewrite_documents(
    documents: DataFrame, width: int, threshold: float, bands: int, band_rows: int
) -> DataFrame:
    texts = documents.select("doc_id", "text").dropna()
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "content")
    )
    lines = lines.where(~_is_blank(col("content"))).select(
        struct("doc_id", "line_no").alias("node"), "content"
    )
    fetch = partial(_fetch_lines, texts)
    bucketize = partial(
        _compute_lsh_buckets, width=width, bands=bands, band_rows=band_rows
    )
    unique_lines, retry_count = store_counting(
        bucketize(lines, _UNDER_CEILING), "buckets IS NULL"
    )
    bucketed = unique_lines
    if retry_count:
        bucketed = bucketed.union(
            store(
                bucketize(store(fetch(unique_lines.where("buckets IS NULL"))), math.inf)
            )
        )
    members = bucketed.select(explode("buckets").alias("bucket"), "node")
    near_duplicates = link_buckets(
        members, fetch, threshold, lambda line: shingle_set(line, width)
    )

    flagged = unique_lines.select("node.*", lit(True).alias("is_first")).union(
        near_duplicates.select("node.*", lit(False))
    )
    first_line_nos, duplicate_line_nos = (
        collect_list(when(col("is_first") == flag, col("line_no")))
        for flag in (True, False)
    )
    retained = (
        flagged.repartition("doc_id")
        .groupBy("doc_id")
        .agg(array_except(first_line_nos, duplicate_line_nos).alias("kept"))
    )
    return _keep_lines(documents, retained)


def _fetch_lines(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``content`` of each distinct ``node``, splitting only the texts that contain a requested line."""
    requested = (
        nodes.select("node.*")
        .distinct()
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("wanted"))
    )
    lines = prefiltered_join(texts, store(requested), "doc_id").select(
        "doc_id", "wanted", split("text", "\n").alias("lines")
    )
    exploded = lines.withColumn("line_no", explode("wanted"))
    return exploded.select(
        struct("doc_id", "line_no").alias("node"),
        get("lines", "line_no").alias("content"),
    )


def _compute_lsh_buckets(
    lines: DataFrame, under_ceiling: float, width: int, bands: int, band_rows: int
) -> DataFrame:
    """Return one row per distinct line, with its first ``node`` and its LSH ``buckets``, one per signature band.

    Shingles are exploded into rows and aggregated into a signature, so everything runs as generated code in the task
    that removes the line's exact duplicates. Starting from a low hash ceiling speeds up the search for minima. If a
    line is so repetitive that one of its minima is not below the ceiling, its ``buckets`` is null and must be
    recomputed without a ceiling.
    """
    digest = {
        "digest_high": xxhash64("content"),
        "digest_low": xxhash64(lit(1), "content"),
    }
    aggs = (
        F.min("node"),
        _code_units(first("content")),
        first(lit(float(under_ceiling))),
    )
    lines = (
        lines.withColumns(digest)
        .groupBy(*digest)
        .agg(*aggs)
        .toDF(*digest, "node", "units", "under_ceiling")
    )
    group_keys = [*digest, "doc_id", "line_no"]
    units = col("units")
    last_start = col("last")
    lines = lines.select("*", "node.*", _last_shingle_start(units, width).alias("last"))
    fraction = col("under_ceiling") / (last_start / 2)
    lines = lines.withColumn(
        "ceiling",
        coalesce(((fraction - 0.5) * 2.0**64).try_cast("long"), lit(2**63 - 1)),
    )

    blocks = lines.withColumn(
        "start", explode(sequence(lit(1), last_start, lit(2 * _BLOCK)))
    )
    # Pad the final block by repeating the last shingle, which does not affect the minima.
    hashes = {
        f"hash_{n}": _hash_shingle(
            units, least(col("start") + 2 * n, last_start), width
        )
        for n in range(_BLOCK)
    }
    signature_cols = [f"min_{n}" for n in range(bands * band_rows)]
    min_hashes = (
        _min_hash(list(hashes), n).alias(name) for n, name in enumerate(signature_cols)
    )
    signatures = (
        blocks.withColumns(hashes).groupBy(*group_keys, "ceiling").agg(*min_hashes)
    )

    buckets = array(
        *(xxhash64(lit(band), *signature_cols[band::bands]) for band in range(bands))
    )
    is_exact = greatest(*signature_cols, lit(-(2**63))) < col("ceiling")
    return signatures.select(
        struct("doc_id", "line_no").alias("node"),
        when(is_exact, buckets).alias("buckets"),
    )


def _min_hash(hash_cols: list[str], index: int) -> Column:
    """Build the aggregate for one MinHash value. Each index reorders the hashes with a bit shift and an XOR mask."""
    mask = random.Random(index).getrandbits(64) - (1 << 63)
    permuted = ", ".join(
        f"shiftleft({name}, {index % _SHIFTS}) ^ {mask}L" for name in hash_cols
    )
    return expr(f"min(least(ceiling, {permuted}))")


def _keep_lines(documents: DataFrame, retained: DataFrame) -> DataFrame:
    """Return each input ``row`` with its text rebuilt from its blank lines and the line numbers in ``retained``."""

    def rebuild_text(lines: Column) -> Column:
        blank_line_nos = array_compact(
            transform(lines, lambda line, line_no: when(_is_blank(line), line_no))
        )
        line_nos = sort_array(array_union(blank_line_nos, coalesce("kept", array())))
        output_lines = array_compact(
            transform(line_nos, lambda line_no: get(lines, line_no))
        )
        return let(
            output_lines,
            lambda arr: named_struct(text=array_join(arr, "\n"), lines=size(arr)),
        )

    text = col("row.text")
    n_lines = col("n_lines")
    n_retained = zeroifnull(array_size("kept"))
    joined = hash_join(
        documents.select("doc_id", struct("*").alias("row")), retained, "doc_id", "left"
    )
    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    is_unchanged = isnull("doc_id") | isnull(text) | (n_retained == n_lines)
    output = when(is_unchanged, named_struct(text=text, lines=n_lines)).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    joined = joined.withColumn("n_lines", zeroifnull(n_line_feeds + 1)).withColumn(
        "left", output
    )
    return joined.select(
        col("row").withField("text", col("left.text")).alias("row"),
        n_lines,
        (n_lines - col("left.lines")).alias("removed_lines"),
        is_true((n_retained == 0) & isnotnull("doc_id") & ~_is_blank(text)).alias(
            "is_emptied"
        ),
    )


def _is_blank(text: Column) -> Column:
    return ltrim(text, lit(_WHITESPACE_CHARS)) == ""


def _code_units(line: Column) -> Column:
    """Encode a line as two-byte code units, so shingles can be sliced without scanning from the start."""
    return encode(line, "UTF-16BE")


def _last_shingle_start(units: Column, width: int) -> Column:
    return greatest(length(units) - (2 * width - 1), lit(1))


def _hash_shingle(units: Column, start: Column, width: int) -> Column:
    return xxhash64(substring(units, start, 2 * width))
