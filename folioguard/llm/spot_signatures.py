"""Document fingerprints that capture prose and ignore boilerplate like menus and lists, using only DataFrame functions.

Based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    conv,
    explode,
    floor,
    get,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from folioguard.functions.columns import let
from folioguard.llm.linking import (
    cluster_documents,
    to_fraction,
    is_similar,
    link_buckets,
    prefix_filter_buckets,
)
from folioguard.llm.steps import prefiltered_join, store

# Articles, forms of "to be" and the most common connectives in English, German, French and Spanish.
ANCHOR_WORDS = """
    a an the is are was be of and to
    der die das den dem des ein eine ist und
    le la les un une du est de et
    el los las una es que y
""".split()
# Other stopwords in the same languages.
SKIP_WORDS = """
    as at by for from in it on or that this with
    als auf für im mit nicht sich von zu
    au avec dans en par pas pour qui sur
    al con del lo no para por se su
""".split()
_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for spot signature extraction.

    Attributes:
        anchors: Lowercase stopwords that each start a signature.
        skipped: Additional stopwords to ignore. Words in neither list are content words.
        chain: Number of content words after an anchor that make up its signature.
        distance: Stride between the content words in a chain.
    """

    anchors: Sequence[str] = tuple(ANCHOR_WORDS)
    skipped: Sequence[str] = tuple(SKIP_WORDS)
    chain: int = 3
    distance: int = 1

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of the full text.

        Chains are truncated at the end of the text. If no content word follows an anchor, a chain starts at every word
        instead. If there are no words, the only signature is the hash of the text. Null or empty text has no signatures.
        """

        def build_signatures(words: Column) -> Column:
            per_word_signatures = transform(
                words, lambda _, position: xxhash64(*self._chain(words, position))
            )
            full_text_signature = when(text != "", array(xxhash64(text))).otherwise(
                array()
            )
            fallback = when(F.size(words) > 0, per_word_signatures).otherwise(
                full_text_signature
            )
            return let(
                self._anchored(words),
                lambda anchored: when(F.size(anchored) > 0, anchored).otherwise(
                    fallback
                ),
            )

        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
        return sort_array(array_distinct(let(words, build_signatures)))

    def _anchored(self, words: Column) -> Column:
        def build_anchored_signatures(filtered_words: Column) -> Column:
            anchor_positions = array_compact(
                transform(
                    filtered_words,
                    lambda word, position: when(self._is_anchor(word), position),
                )
            )

            def hash_chains(content_words: Column) -> Column:
                def hash_chain(
                    position: Column, num_preceding_anchors: Column
                ) -> Column:
                    start = position - num_preceding_anchors
                    return when(
                        start < F.size(content_words),
                        xxhash64(
                            filtered_words[position], *self._chain(content_words, start)
                        ),
                    )

                return array_compact(transform(anchor_positions, hash_chain))

            return let(
                F.filter(filtered_words, lambda word: ~self._is_anchor(word)),
                hash_chains,
            )

        skip_words = sorted(set(self.skipped) - set(self.anchors))
        return let(
            F.filter(words, lambda word: ~word.isin(skip_words)),
            build_anchored_signatures,
        )

    def _is_anchor(self, word: Column) -> Column:
        return word.isin(list(self.anchors))

    def _chain(self, words: Column, start: Column) -> list[Column]:
        return [get(words, start + i * self.distance) for i in range(self.chain)]


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1.0 if both are empty."""
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(array_intersect(left, right))
    return let(
        intersection_size,
        lambda overlap: coalesce(try_divide(overlap, total_size - overlap), lit(1.0)),
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a partition so that sets meeting the threshold fall in the same or adjacent partitions."""
    # Add an epsilon so that rounding errors cannot put matching sets two partitions apart.
    width = -math.log(to_fraction(threshold)) + 1e-6
    return floor(log(greatest(size, lit(1))) / width)


def is_match(left: Column, right: Column, threshold: float) -> Column:
    """Check whether two signature sets meet the similarity threshold.

    Only sets in the same or adjacent length partitions are intersected.
    """
    partitions = [length_partition(F.size(side), threshold) for side in (left, right)]
    return (F.abs(partitions[0] - partitions[1]) <= 1) & is_similar(
        left, right, threshold
    )


def serialize_signatures(signatures: Column) -> Column:
    """Serialize a signature set as a string of space-separated base-36 numbers."""
    return array_join(
        transform(signatures, lambda signature: conv(F.hex(signature), 16, 36)), " "
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Fingerprint ``text`` and compare it with other text columns in the same row, such as earlier versions.

    Adds ``signatures``, plus ``<other>_signatures``, ``<other>_likeness`` and ``<other>_matches`` for each column
    ``<other>`` in ``other_cols``. Null text is treated as empty. Other columns pass through.
    """
    source_cols = {"signatures": "text"} | {
        f"{other}_signatures": other for other in other_cols
    }
    signatures_df = df.withColumns(
        {
            name: config.signatures(col(text_col))
            for name, text_col in source_cols.items()
        }
    )
    pairs = {
        other: (col("signatures"), col(f"{other}_signatures")) for other in other_cols
    }
    return signatures_df.withColumns(
        {
            f"{other}_likeness": jaccard_similarity(*pair)
            for other, pair in pairs.items()
        }
        | {
            f"{other}_matches": is_match(*pair, threshold)
            for other, pair in pairs.items()
        }
    )


def match_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    config: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose signatures meet a Jaccard threshold, with no false negatives.

    Returns one row per input row: ``doc_id``, ``n_signatures``, ``component_id`` (the smallest id in the connected
    component) and ``kept``. Prefix filtering indexes only each document's rarest signatures, in its own length
    partition and the next.

    Null or empty text never matches. Neither do rows with a null id, which are kept with a null component. Rows with
    the same id are treated as one document, but each appears in the output. Other columns are ignored.
    """

    def link_similar_sets(sets_df: DataFrame) -> DataFrame:
        sized_sets_df = sets_df.selectExpr(
            "*", "0 AS scope", "bigint(size(items)) AS size"
        )
        prefix_index_df = store(prefix_filter_buckets(sized_sets_df, threshold))
        partition = length_partition(col("size"), threshold)
        buckets = explode(
            array(xxhash64("bucket", partition), xxhash64("bucket", partition + 1))
        )
        members_df = prefix_index_df.select(buckets.alias("bucket"), "node")
        contents_df = sets_df.toDF("node", "content")
        return link_buckets(
            members_df,
            lambda nodes_df: prefiltered_join(
                contents_df, nodes_df, "node", "left_semi"
            ),
            threshold,
        )

    signatures_df = documents.select(
        "doc_id", config.signatures(col("text")).alias("items")
    )
    digest_fields = xxhash64("items").alias("high"), xxhash64(lit(1), "items").alias(
        "low"
    )
    num_signatures = F.size("items").cast("long")
    summaries_df = store(
        signatures_df.withColumns(
            {
                "n_signatures": num_signatures,
                "digest": when(num_signatures > 0, struct(*digest_fields)),
            }
        )
    )
    return cluster_documents(summaries_df, "items", link_similar_sets).select(
        "doc_id", "n_signatures", "component_id", "kept"
    )
