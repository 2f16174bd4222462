"""Mix corpus sources to target weights with weighted fair queueing, using only DataFrame functions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from folioguard.llm.steps import hash_join, store, with_prefix_sums

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Flow key prefix for named sources, and the flow key for the null source, which sorts after all named sources.
_NAMED, _UNNAMED = "+", "-"


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    Attributes:
        documents: One row per input row: ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``,
            and ``taken``, the number of words sampled from it, including repeats.
        queue: One row per sampled piece: its document's ``doc_id``, ``text_hash`` and ``size``, its ``epoch`` and
            ``first_word`` (both zero-based), its length in ``words``, and the ``position`` of its first word in the
            mix. Any long contiguous range of the queue contains the sources in their target proportions.
    """

    documents: DataFrame
    queue: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Sample documents (``doc_id``, ``text``, ``source``) by source weight, up to ``budget_share`` times their words.

    ``weights`` is either a mapping by source, where missing sources get zero, or a sequence assigned round-robin to
    the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed by weight.

    Each source's documents are shuffled and repeated. A document's virtual finish time is the source's cumulative word
    count at its end, divided by the source's target. Documents are selected in finish time order until the budget is
    exhausted. The document that crosses a source's target is split in two, so targets are met to within a few words.

    Null or blank texts have no words and are never sampled. Duplicate rows and rows with a null id are treated as
    ordinary documents. Ties are broken by source order. Other columns are ignored, and the result is deterministic.
    """
    doc_sizes = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        coalesce(concat(lit(_NAMED), "source"), lit(_UNNAMED)).alias("flow"),
        zeroifnull(regexp_count("text", lit(f"[^{_WHITESPACE_CHARS}]+")))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = store(doc_sizes.withColumn("row", monotonically_increasing_id()))
    sources = store(
        _assign_weights(
            doc_sizes.groupBy("flow").agg(F.sum("size").alias("source_size")), weights
        )
    )
    budget, targets = _allocate_budget(sources, budget_share, max_epochs)

    random_order = [xxhash64(lit(seed), "doc_id"), "doc_id", "text_hash", "row"]
    doc_offsets = store(
        hash_join(
            with_prefix_sums(
                doc_sizes, random_order, {"before": col("size")}, by="flow"
            ),
            targets,
            "flow",
        )
    )
    queue = with_prefix_sums(
        _expand_epochs(doc_offsets, max_epochs),
        ["finish", "flow", "end"],
        {"position": col("words")},
    )
    queue = queue.where(col("position") < budget).withColumn(
        "words", least("words", budget - col("position"))
    )

    sampled_words = queue.groupBy("row").agg(F.sum("words").alias("taken"))
    doc_stats = doc_offsets.join(sampled_words, "row", "left").withColumn(
        "taken", zeroifnull("taken")
    )
    return MixPlan(
        doc_stats.select("doc_id", "size", "source_size", "target", "taken"),
        queue.select(
            "doc_id", "text_hash", "size", "epoch", "first_word", "words", "position"
        ),
    )


def apply_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each row of ``documents`` once per sampled epoch, with ``text`` truncated to the sampled words.

    Rows with the same id and text are interchangeable: each is emitted as often as the most sampled of them.
    """
    word_limit = nullif(F.max(col("first_word") + col("words")), F.max("size")).alias(
        "words"
    )
    samples = mix.queue.groupBy(
        struct("doc_id", "text_hash").alias("key"), "epoch"
    ).agg(word_limit)
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    sampled_docs = hash_join(
        documents.select(join_key, struct("*").alias("row")), samples, "key"
    )
    text = _truncate_words(col("row.text"), col("words"))
    return sampled_docs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < float("inf") for weight in values):
        raise ValueError("Give one or more weights, all finite and none negative.")
    if isinstance(weights, Mapping):
        flow_keys = [
            _UNNAMED if source is None else _NAMED + source for source in weights
        ]
        weight = try_element_at(map_from_arrays(lit(flow_keys), lit(values)), "flow")
        return sources.withColumn("weight", zeroifnull(weight))
    indexed = with_prefix_sums(sources, ["flow"], {"number": lit(1)})
    return indexed.withColumn(
        "weight", lit(values)[(col("number") % len(values)).cast("int")]
    ).drop("number")


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> tuple[int, DataFrame]:
    """Return the word budget and each source's ``target``, allocated by water-filling.

    A target is the source's weight times a common level, up to its cap. Sources reach their caps in order of size
    divided by weight. Treating each prefix of that order as capped gives a candidate level; the highest is correct.
    """
    size = col("source_size")
    weight = col("weight")
    sums = F.sum(size), F.sum(when(weight > 0, size)), F.sum(weight)
    total_words, eligible_words, total_weight = sources.agg(
        *map(zeroifnull, sums)
    ).first()
    budget = min(budget_share * total_words, max_epochs * eligible_words)
    sum_cols = {"capped_words": size * max_epochs, "capped_weight": weight}
    cumulative = with_prefix_sums(
        sources.where(weight > 0), [size / weight, "flow"], sum_cols
    )
    candidate_levels = try_divide(
        budget - col("capped_words"), total_weight - col("capped_weight")
    )
    level = cumulative.agg(zeroifnull(F.max(candidate_levels))).first()[0]
    return int(budget), sources.select(
        "flow", size, least(weight * level, size * max_epochs).alias("target")
    )


def _expand_epochs(doc_offsets: DataFrame, max_epochs: int) -> DataFrame:
    """Repeat documents per epoch, split at the source's target, and add the in-source ``end`` and ``finish`` time."""
    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    repeated = doc_offsets.where("target > 0").withColumn("epoch", epochs)
    repeated = repeated.withColumn("begin", expr("epoch * source_size + before"))
    repeated = repeated.withColumn(
        "head", expr("least(greatest(floor(target) - begin, 0), size)")
    )
    pieces = repeated.selectExpr(
        "*", "stack(2, 0L, head, head, size - head) AS (first_word, words)"
    ).where("words > 0")
    end = col("begin") + col("first_word") + col("words")
    order_cols = end.alias("end"), (end / col("target")).alias("finish")
    return pieces.select(
        "row",
        "doc_id",
        "text_hash",
        "size",
        "flow",
        "epoch",
        "first_word",
        "words",
        *order_cols,
    )


def _truncate_words(text: Column, limit: Column) -> Column:
    """Truncate the text to its first ``limit`` words, or leave it unchanged if ``limit`` is null."""
    with_leading_space = regexp_extract_all(
        text, lit(f"\\G[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+"), 0
    )
    return when(limit.isNull(), text).otherwise(
        array_join(F.slice(with_leading_space, 1, limit.cast("int")), "")
    )
