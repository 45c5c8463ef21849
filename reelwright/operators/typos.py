"""Fuzzy term matching by edit distance, using equi-joins on blocking keys that similar terms must share.

An edit is an insertion, deletion, substitution or adjacent transposition, and no character is edited twice
(optimal string alignment). The keys only generate candidates; the exact distance is then computed for each pair.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelwright.functions.common import evaluate_once
from reelwright.operators.skew import skew_join, get_shuffle_partitions
from reelwright.session import materialize

# Longer query terms have too many deletion variants, so they are matched on segment keys instead.
MAX_SHORT_TERM_LENGTH = 14


def max_edits_sql(term_col: str) -> str:
    """Return SQL for a term's maximum edit distance: 0 up to 2 characters, 1 up to 5, otherwise 2."""
    return f"CASE WHEN length({term_col}) <= 2 THEN 0 WHEN length({term_col}) <= 5 THEN 1 ELSE 2 END"


def find_fuzzy_matches(query_terms: DataFrame, index_terms: DataFrame) -> DataFrame:
    """Return all (query_term, index_term, edits) within the query term's edit limit. Both inputs need a ``term`` column."""
    query_df = materialize(query_terms.selectExpr("term AS query_term"))
    # Each term explodes into dozens of keys, so repartition even a small vocabulary across all tasks.
    index_df = materialize(
        index_terms.selectExpr("term AS index_term").repartition(
            get_shuffle_partitions(query_df.sparkSession)
        )
    )
    query_keys = _generate_deletion_keys(
        query_df.filter(f"length(query_term) <= {MAX_SHORT_TERM_LENGTH}"), "query_term"
    ).union(
        _generate_segment_keys(
            query_df.selectExpr("*", "length(query_term) AS size", "0 AS shift"),
            "query_term",
        )
    )
    index_with_sizes = index_df.selectExpr(
        "*", "explode(sequence(length(index_term) - 2, length(index_term) + 2)) AS size"
    )
    index_keys = _generate_deletion_keys(
        index_df.filter(f"length(index_term) <= {MAX_SHORT_TERM_LENGTH + 2}"),
        "index_term",
    ).union(
        _generate_segment_keys(
            index_with_sizes.selectExpr("*", "explode(sequence(-2, 2)) AS shift"),
            "index_term",
        )
    )
    candidates = (
        skew_join(index_keys, query_keys, "key")
        .select("query_term", "index_term")
        .distinct()
    )
    return with_edit_distance(candidates, "query_term", "index_term").filter(
        f"edits <= {max_edits_sql('query_term')}"
    )


def with_edit_distance(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add an ``edits`` column with the edit distance between two columns, or null if it exceeds two.

    After the common prefix and suffix are stripped, two edits can only be at the two ends of the
    remainder. Transpositions there are handled separately, and Spark's ``levenshtein`` covers the rest.
    """

    def common_affix_length_sql(col_a: str, col_b: str, sign: str) -> str:
        min_length = f"least(length({col_a}), length({col_b}))"
        is_mismatch = f"at -> at > {min_length} OR substr({col_a}, {sign}at, 1) != substr({col_b}, {sign}at, 1)"
        return f"explode(array(filter(sequence(1, {min_length} + 1), {is_mismatch})[0] - 1)) AS shared"

    def distance_with_swaps_sql(head_swaps: int, tail_swaps: int) -> str:
        num_swaps = head_swaps + tail_swaps
        inner_substrings = ", ".join(
            f"substr({column}, {2 * head_swaps + 1}, length({column}) - {2 * num_swaps})"
            for column in "ab"
        )
        return f"""
            if(least(length(a), length(b)) >= {2 * num_swaps}
               AND left(a, {2 * head_swaps}) = reverse(left(b, {2 * head_swaps}))
               AND right(a, {2 * tail_swaps}) = reverse(right(b, {2 * tail_swaps})),
               {num_swaps} + nullif(levenshtein({inner_substrings}, {2 - num_swaps}), -1), NULL)"""

    distance_exprs = ", ".join(
        distance_with_swaps_sql(head_swaps, tail_swaps)
        for head_swaps, tail_swaps in product((0, 1), repeat=2)
    )
    return (
        pairs.selectExpr("*", common_affix_length_sql(left_col, right_col, ""))
        .selectExpr(
            *pairs.columns,
            f"substr({left_col}, shared + 1) AS a",
            f"substr({right_col}, shared + 1) AS b",
        )
        .selectExpr("*", common_affix_length_sql("a", "b", "-"))
        .selectExpr(
            *pairs.columns,
            "left(a, length(a) - shared) AS a",
            "left(b, length(b) - shared) AS b",
        )
        .select(
            *pairs.columns,
            evaluate_once(expr(f"least({distance_exprs})")).alias("edits"),
        )
    )


def _generate_deletion_keys(terms: DataFrame, term_col: str) -> DataFrame:
    """Generate a join key for every deletion variant within a term's edit limit; similar terms share a key.

    Position 0 means no deletion.
    """
    return (
        terms.selectExpr(term_col, f"{max_edits_sql(term_col)} AS allowed")
        .selectExpr(
            "*",
            f"explode(sequence(0, if(allowed > 0, length({term_col}), 0))) AS later",
        )
        .selectExpr(
            "*", f"if(later = 0, {term_col}, overlay({term_col}, '', later, 1)) AS form"
        )
        .selectExpr(
            "*",
            "explode(sequence(0, if(allowed > 1 AND later > 0, later - 1, 0))) AS earlier",
        )
        .selectExpr(
            term_col,
            "xxhash64(if(earlier = 0, form, overlay(form, '', earlier, 1))) AS key",
        )
    )


def _generate_segment_keys(terms: DataFrame, term_col: str) -> DataFrame:
    """Generate join keys from the three segments of a query term of length ``size``, offset by ``shift``.

    Segments are one character apart, so a transposition affects only one. Two edits leave at least
    one segment intact, shifted by at most two positions.
    """
    return (
        terms.filter(f"size > {MAX_SHORT_TERM_LENGTH}")
        .selectExpr(
            "*", "int((size - 2) DIV 3) AS width", "explode(sequence(0, 2)) AS third"
        )
        .selectExpr("*", "third * (width + 1) + 1 + shift AS start")
        .filter("start >= 1")
        .selectExpr(
            term_col, f"xxhash64(size, third, substr({term_col}, start, width)) AS key"
        )
    )
