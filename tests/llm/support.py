"""Synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "É",
    "é",
    "a\N{NO-BREAK SPACE}b",
    "📎 📎 📎",
    "\0",
    "x\r\ny\r\n",
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = "row node bucket parent component size lines kept key words piece flow new left cell a.b".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a text of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = generate_text(seed * 1000 + index + 10**6, 1)
    return " ".join(words)


def corpus(spark: SparkSession, texts) -> DataFrame:
    """Build a multi-partition corpus with colliding columns. IDs start at 0 unless given as ``(id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_colliding_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS}
    )


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(tokens, width: int) -> set:
    """Return the distinct shingles of ``width`` tokens. Shorter input yields one shingle, and empty input none."""
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def cluster_by_jaccard(sets: Mapping[Hashable, set], threshold: str = "0.8") -> dict:
    """Map each key to its component root, linking non-empty sets that meet the Jaccard threshold. Checks all pairs."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap * denominator >= numerator * (
            len(left) + len(right) - overlap
        )

    return find_component_roots(
        sets, ((a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b]))
    )
