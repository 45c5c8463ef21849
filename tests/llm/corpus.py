"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwright.session import create_small_df
from tests.comparison import collect_dicts

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Column names that the operators use internally.
CLASHING_COLUMNS = "row key found kept count size ids lines spans score text_hash n_words component_id slot host pivot".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "a\x1cb\x85c\xa0d",
    "😀 É é\r\nİ ǅ ß",
    "x" * 70_000,
]


def generate_texts(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=count)
    ]


def documents(spark: SparkSession, rows: list[dict | str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra clashing columns. Each row is a dict or just its text."""
    partial_rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    full_rows = [
        {"doc_id": doc_id, "n_chars": len(row.get("text") or "")} | row
        for doc_id, row in enumerate(partial_rows)
    ]
    return with_clashing_columns(create_small_df(spark, full_rows, DOCUMENTS_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS}).coalesce(3)


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows sorted by ID, nulls last."""
    return sorted(collect_dicts(df), key=lambda row: (row[key] is None, row[key] or 0))


def reference_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component. Nodes are numbered from 0."""
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots
