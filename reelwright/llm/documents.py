"""Helpers for passing whole documents through an operator.

Each document is packed into a single ``row`` struct so its column names cannot collide with the operator's own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, length, min_by, struct, xxhash64


def pack_rows(docs: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the keys and pack all document columns into a ``row`` struct."""
    return docs.select(*keys, struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing its text and recomputing ``n_chars`` if that column exists."""
    docs = packed_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def deduplicate_by_key(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one ``row`` per key, chosen deterministically regardless of input order."""
    return packed_df.groupBy(*keys).agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return xxhash64("text").alias("text_hash")


def text_key() -> Column:
    """Return a non-null join key combining the text hash and document id, so ids may be duplicated or null."""
    return expr(
        "unhex(lpad(hex(xxhash64(text)), 16, '0')) || binary(coalesce(string(doc_id), '')) AS text_key"
    )
