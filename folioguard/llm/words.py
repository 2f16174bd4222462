"""Vectorized tokenization of text batches within a task, avoiding a per-word Python loop."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Worker memory grows with the amount of text processed at once, so batches are sliced to roughly this size.
SLICE_BYTES = 2 << 20


class WordBatch(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of each word.
        owners: The index of the text that each word belongs to.
        counts: The word count of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def following(self) -> np.ndarray:
        """Return the number of words that follow each word in its text."""
        return np.cumsum(self.counts)[self.owners] - np.arange(1, len(self.owners) + 1)


def map_texts(
    text: Column, transform: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``transform`` to slices of a text column. Texts are never split, and nulls become empty strings."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch).to_numpy(), dtype=np.int64)
                // SLICE_BYTES
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
            ):
                yield transform(batch[start:end])

    # Mark the UDF as nondeterministic so Spark does not duplicate the call in every filter on its result.
    transform_udf = arrow_udf(transform_batches, result_type).asNondeterministic()
    return transform_udf(sanitize_text(text))


def sanitize_text(text: Column) -> Column:
    """Make text safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_ids,
        np.bincount(text_ids, minlength=len(texts)),
    )


def bare(words: pa.Array) -> pa.Array:
    """Lowercase words and remove all punctuation and symbols."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    # Shift and multiplier constants from SplitMix64.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def group_by_text(
    values: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Split values into one array per text. The input must be sorted by ``text_ids``."""
    return [
        values[start:end]
        for start, end in pairwise(np.searchsorted(text_ids, np.arange(num_texts + 1)))
    ]


def to_list_array(
    arrays: list[np.ndarray] | np.ndarray, item_type: type = np.int64
) -> pa.ListArray:
    """Convert one or more arrays, or the rows of a matrix, to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(arrays).astype(item_type, copy=False)
    )
