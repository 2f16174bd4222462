"""Pack tokenized documents into fixed-length training sequences with little padding and few splits."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from folioguard.llm.cutting_stock import plan_patterns
from folioguard.llm.steps import hash_join, store, with_prefix_sums
from folioguard.llm.tokens import BatchTokenizer
from folioguard.llm.words import to_list_array, map_texts

# Lengths are rounded up to at most this many distinct sizes, which bounds the linear program and its patterns.
MAX_SIZES = 256
_RUN_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    max_padding: float = 0.03,
) -> DataFrame:
    """Tokenize each document (``doc_id``, ``text``), append ``end_id``, and pack the token ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` (consecutive from 0) and ``offset`` (in the sequence, without gaps).

    Long documents are split every ``sequence_length`` tokens. Only a histogram of piece lengths is collected to the
    driver, to plan which lengths share a sequence. Pieces of each length are then ranked and assigned to the planned
    slots in order. If the best pattern's padding ratio would exceed ``max_padding``, its pieces are instead
    concatenated and split at sequence boundaries.

    A null or blank text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file. It is broadcast, so executors do not need access to the path.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    id_dtype = np.dtype(
        "<u2" if max(end_id, _max_token_id(spark, tokenizer_bc)) < 1 << 16 else "<u4"
    )
    pieces = store(
        _tokenize_and_split(documents, tokenizer_bc, end_id, sequence_length, id_dtype)
    )
    placements = place_pieces(
        pieces.select("piece", "length"), sequence_length, max_padding
    )

    def unpack(packed: pa.Array) -> pa.Array:
        return to_list_array(
            [np.frombuffer(ids, id_dtype) for ids in packed.to_pylist()], np.int32
        )

    byte_offset, n_bytes = (
        col(name).cast("int") * id_dtype.itemsize for name in ("skip", "length")
    )
    return hash_join(pieces.drop("length"), placements, "piece").select(
        "piece.doc_id",
        (col("piece.start") + col("skip")).alias("start"),
        "length",
        arrow_udf(unpack, "array<int>")(
            substring("packed", byte_offset + 1, n_bytes)
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Combine ``pack_documents`` output into one row per sequence, with padded ``ids`` and piece start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    sequences = sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.offset").alias("offsets"),
    )
    return sequences.withColumn(
        "ids", concat("ids", array_repeat(lit(pad_id), sequence_length - F.size("ids")))
    )


def place_pieces(
    pieces: DataFrame, sequence_length: int, max_padding: float
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to materialized rows with a unique ``piece`` and its ``length``.

    A piece that must be split produces two rows, each with its ``length`` and the number of tokens to ``skip``.
    """
    bin_width = -(-sequence_length // MAX_SIZES)
    capacity = sequence_length // bin_width
    binned = pieces.withColumn(
        "size", least(ceil(col("length") / bin_width), lit(capacity))
    )
    demand, token_counts = np.zeros((2, capacity), np.int64)
    for size, count, total in (
        binned.groupBy("size").agg(F.count("*"), F.sum("length")).collect()
    ):
        demand[size - 1], token_counts[size - 1] = count, total
    mean_lengths = token_counts / np.maximum(demand, 1)
    min_fill = sequence_length * (1 - max_padding)
    plan = [
        (pattern, repeats)
        for pattern, repeats in plan_patterns(demand)
        if pattern @ mean_lengths >= min_fill
    ]

    random_order = [xxhash64("piece.doc_id", "piece.start"), "piece"]
    ranked = with_prefix_sums(binned, random_order, {"rank": lit(1)}, by="size")
    runs = pieces.sparkSession.createDataFrame(_plan_to_runs(plan)).withColumnRenamed(
        "size", "run_size"
    )
    in_run = expr("size = run_size AND rank >= first_rank AND rank < end_rank")
    planned_sequence = expr(
        "first_sequence + (rank - first_rank) div per_sequence"
    ).alias("sequence_id")
    assignments = store(
        ranked.join(broadcast(runs), in_run, "left").select(
            "piece", "length", planned_sequence
        )
    )

    assigned = assignments.where("sequence_id IS NOT NULL").withColumn("skip", lit(0))
    unassigned = with_prefix_sums(
        assignments.where("sequence_id IS NULL"),
        random_order,
        {"position": col("length")},
    )
    placements = assigned.unionByName(
        _split_at_sequence_boundaries(
            unassigned, sequence_length, sum(repeats for _, repeats in plan)
        )
    )
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(*random_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placements.withColumn(
        "offset", zeroifnull(F.sum("length").over(offset_window))
    )


def _max_token_id(spark: SparkSession, tokenizer_bc: Broadcast) -> int:
    """Find the largest token id on an executor, because a process that loads a vocabulary never frees that memory."""

    def get_max_id(batch: pa.Array) -> pa.Array:
        return pa.repeat(
            max(Tokenizer.from_buffer(tokenizer_bc.value).get_vocab().values()),
            len(batch),
        )

    return (
        spark.range(0, 1, 1, 1).select(arrow_udf(get_max_id, "bigint")("id")).first()[0]
    )


def _tokenize_and_split(
    documents: DataFrame,
    tokenizer_bc: Broadcast,
    end_id: int,
    max_length: int,
    id_dtype: np.dtype,
) -> DataFrame:
    tokenizer_cache = []

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        if not tokenizer_cache:
            tokenizer_cache.append(BatchTokenizer(tokenizer_bc.value.decode()))
        token_ids = [
            np.append(ids.values, end_id).astype(id_dtype)
            for ids in tokenizer_cache[0].encode(texts)
        ]
        parts = [
            [ids[i : i + max_length].tobytes() for i in range(0, len(ids), max_length)]
            for ids in token_ids
        ]
        fields = [
            pa.array(map(len, token_ids), pa.int64()),
            pa.array(parts, pa.list_(pa.binary())),
        ]
        return pa.StructArray.from_arrays(fields, ["doc_tokens", "parts"])

    tokenized = documents.select(
        "doc_id",
        map_texts(
            col("text"),
            tokenize_batch,
            "struct<doc_tokens bigint, parts array<binary>>",
        ).alias("ids"),
    ).withColumn("row", monotonically_increasing_id())
    parts = tokenized.select(
        "doc_id",
        "row",
        "ids.doc_tokens",
        posexplode("ids.parts").alias("number", "packed"),
    )
    start = col("number").cast("long") * max_length
    length = (F.length("packed") / id_dtype.itemsize).cast("long")
    piece_key = struct("doc_id", start.alias("start"), "row")
    return parts.select(
        piece_key.alias("piece"), length.alias("length"), "doc_tokens", "packed"
    )


def _plan_to_runs(plan: list[tuple[np.ndarray, int]]) -> pa.Table:
    """Build a lookup table that maps rank ranges to sequences, with one row per pattern and size."""
    runs, next_rank, next_sequence = [], {}, 0
    for pattern, repeats in plan:
        for size in np.flatnonzero(pattern) + 1:
            first_rank = next_rank.get(size, 0)
            next_rank[size] = first_rank + repeats * pattern[size - 1]
            runs.append(
                (size, first_rank, next_rank[size], pattern[size - 1], next_sequence)
            )
        next_sequence += repeats
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS
    )


def _split_at_sequence_boundaries(
    pieces: DataFrame, sequence_length: int, first_sequence: int
) -> DataFrame:
    split_points = pieces.selectExpr(
        "piece",
        "length",
        f"{first_sequence} + position div {sequence_length} AS opened",
        f"least(length, {sequence_length} - position % {sequence_length}) AS head",
    )
    split_expr = "stack(2, opened, 0L, head, opened + 1, head, length - head) AS (sequence_id, skip, length)"
    return split_points.selectExpr("piece", split_expr).where("length > 0")
