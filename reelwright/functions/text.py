"""Text tokenization for search."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

WORD = r"[\p{L}\p{Nd}]+"
POSSESSIVE = r"(?<=[\p{L}\p{Nd}])['’][sS](?![\p{L}\p{Nd}])"
# English words that are too common to be useful search terms.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then there these they "
    "this to was will with"
).split()


def terms(text: Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """Tokenize text into lowercase alphanumeric terms and remove stop words."""
    words = transform(regexp_extract_all(text, lit(WORD), 0), lower)
    return F.filter(words, lambda word: ~word.isin(list(stop_words)))


def strip_possessives(text: Column) -> Column:
    """Remove the trailing possessive 's from each word."""
    return regexp_replace(text, POSSESSIVE, "")
