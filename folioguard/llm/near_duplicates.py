"""Near-duplicate document detection using fast similarity sketching, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, explode, min_by, struct

from folioguard.llm.linking import cluster_documents, link_buckets
from folioguard.llm.steps import hash_join, prefiltered_join, store
from folioguard.llm.words import (
    distinct,
    hash_strings,
    to_list_array,
    map_texts,
    group_by_text,
    mix64,
    split_words,
)
from folioguard.operators.relational import split_by_key_bitmap

EMPTY_BIN = np.iinfo(np.uint64).max


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    band_rows: int = 6,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose word shingle sets meet a Jaccard threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether that is the row's own id). Every match is verified on the full sets. With the
    default bands, the false negative rate is about 1 in 200,000 at similarity 0.8 and negligible at 0.9.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than a shingle forms a single shingle. Null or blank texts never match. Rows with a null id never match either,
    and are kept with a null component. Rows that share an id are treated as one document, but each gets an output
    row. Other columns are ignored.
    """

    def summarise(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        digests = pa.array(
            [xxhash.xxh3_128_digest(items) if len(items) else None for items in sets],
            pa.binary(),
        )
        keys = band_keys(similarity_sketches(sets, bands * band_rows), bands)
        fields = [pa.array(map(len, sets), pa.int64()), digests, to_list_array(keys)]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "buckets"])

    def fetch_sets(nodes: DataFrame) -> DataFrame:
        texts = prefiltered_join(
            documents.select(col("doc_id").alias("node"), "text"),
            nodes,
            "node",
            "left_semi",
        )
        sets = map_texts(
            col("text"),
            lambda batch: to_list_array(shingle_sets(batch, shingle_words)),
            "array<bigint>",
        )
        return texts.withColumn("content", sets)

    def link(unique_docs: DataFrame) -> DataFrame:
        return link_buckets(
            unique_docs.select(explode("buckets").alias("bucket"), "node"),
            fetch_sets,
            threshold,
        )

    summary = map_texts(
        col("text"),
        summarise,
        "struct<n_shingles bigint, digest binary, buckets array<bigint>>",
    )
    summaries = store(
        documents.select("doc_id", summary.alias("summary")).select(
            "doc_id", "summary.*"
        )
    )
    return cluster_documents(summaries, "buckets", link).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each ``find_near_duplicates`` cluster, preserving all columns.

    Rows with a null id are always kept.
    """
    clusters = find_near_duplicates(documents, shingle_words, threshold)
    id_stats = clusters.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    duplicate_ids = store(id_stats.where("NOT kept OR rows > 1").drop("rows"))
    candidates, unique_rows = split_by_key_bitmap(rows, duplicate_ids, ["doc_id"])
    flagged = hash_join(candidates, duplicate_ids, "doc_id", "left")
    retained = unique_rows.select("row").union(
        flagged.where("kept IS NULL").select("row")
    )
    if not duplicate_ids.where("kept").isEmpty():
        deduped = (
            flagged.where("kept")
            .groupBy("doc_id")
            .agg(min_by("row", struct("row.text")))
        )
        retained = retained.union(deduped.drop("doc_id"))
    return retained.select("row.*")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles."""
    words = split_words(pc.ascii_lower(texts))
    shingles = hashes = hash_strings(words.vocabulary)[words.codes]
    n_following = words.following()
    for offset in range(1, width):
        shingles = np.where(
            n_following >= offset, mix64(shingles) + np.roll(hashes, -offset), shingles
        )
    is_start = n_following >= np.minimum(width, words.counts)[words.owners] - 1
    return [
        distinct(group)
        for group in group_by_text(
            shingles[is_start], words.owners[is_start], len(texts)
        )
    ]


def similarity_sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Compute a sketch of ``bins`` values per set. Two sketches match in a bin with their Jaccard probability.

    In each round, every item is hashed to a random bin and value, and a bin keeps the minimum value from the earliest
    round that hit it. A set is done once all its bins are filled, which takes one round for a long text. After
    ``bins`` rounds, all items are assigned to each bin in turn, so even a single item fills every bin.
    """
    sketches = np.full((len(sets), bins), EMPTY_BIN, np.uint64)
    items = np.concatenate(sets)
    sizes = np.array([len(item_set) for item_set in sets])
    active = np.arange(len(sets))
    for round_no, salt in enumerate(mix64(np.arange(1, 2 * bins + 1, dtype=np.uint64))):
        if not len(items):
            break
        hashes = mix64(items ^ salt)
        bin_indices = (
            ((hashes & 0xFFFFFF) * bins >> 24).astype(np.int64)
            if round_no < bins
            else round_no - bins
        )
        values = np.uint64(round_no << 40) | hashes >> 24
        np.minimum.at(
            sketches.reshape(-1), np.repeat(active * bins, sizes) + bin_indices, values
        )
        has_empty_bins = (sketches[active] == EMPTY_BIN).any(axis=1)
        items = items[np.repeat(has_empty_bins, sizes)]
        sizes = sizes[has_empty_bins]
        active = active[has_empty_bins]
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Split each sketch into ``bands`` equal bands and hash each with its index to get an LSH bucket key."""
    keys = mix64(np.arange(bands, dtype=np.uint64))
    for values in np.moveaxis(sketches.reshape(len(sketches), bands, -1), 2, 0):
        keys = mix64(keys ^ values)
    return keys
