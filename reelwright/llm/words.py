"""Word tokenisation on ASCII whitespace (space, and tab through carriage return)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, lit, regexp_count, split

WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITE_SPACE}]+")), lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` after its first ``count`` words, preserving the original whitespace."""
    tokens = split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    return array_join(F.slice(tokens, 1, count.cast("int")), "")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and offsets such that text ``i`` has ``words[offsets[i]:offsets[i + 1]]``."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    cumulative_counts = np.concatenate([[0], np.cumsum(is_word)])
    return tokens.values.filter(is_word), cumulative_counts[tokens.offsets.to_numpy()]
