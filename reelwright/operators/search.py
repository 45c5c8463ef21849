"""Batch full-text search over the catalogue, using an inverted index and BM25 ranking.

A field's score is the sum of its term scores, and a film's score is that of its best field. With ``fuzzy``,
a query term matches the best-scoring index term within the allowed edit distance, with a penalty per edit.

Films are hash-partitioned into shards, each of which scores, counts and shortlists its own hits. This
spreads common terms across all tasks and avoids shuffling the hits themselves.
"""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    isnull,
    row_number,
    when,
)

from reelwright.functions.common import page_number, translate
from reelwright.functions.stemming import stem
from reelwright.functions.text import ENGLISH_STOP_WORDS, terms, strip_possessives
from reelwright.operators.catalogue import CREW_LIST_COLUMNS
from reelwright.operators.keyed import get_top_n_rows
from reelwright.operators.ordering import row_number_in_groups
from reelwright.operators.skew import (
    SizedDataFrame,
    skew_join,
    materialize_with_size,
    get_shuffle_partitions,
)
from reelwright.operators.typos import find_fuzzy_matches
from reelwright.session import materialize

CREW_FIELDS = {role: f"{name}_names" for role, name in CREW_LIST_COLUMNS.items()}
FIELD_BOOSTS = {"title": 3, "description": 1} | dict.fromkeys(CREW_FIELDS.values(), 1)
# BM25 parameters: term frequency saturation (K1) and field length normalization (B).
K1, B = 1.2, 0.75
FIELD_TERM_KEY = ["field_name", "term"]
PAGE_KEY = ["phrase", "page_size", "page_number"]
MAX_PAGE_SIZE = 100
# Query term sets up to this size are pushed down to the index scan as a filter.
SMALL_TERM_SET_BYTES = 16 * 2**10


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: postings per (field_name, term, film_id), term and field statistics, and film display columns."""

    postings: DataFrame
    terms: DataFrame
    fields: DataFrame
    films: DataFrame
    stemmed: bool = False

    def entries(self) -> DataFrame:
        """Return the postings joined with their term's ``doc_freq`` and their field's ``film_count``."""
        return skew_join(self.postings, self.terms, FIELD_TERM_KEY).join(
            broadcast(self.fields), "field_name"
        )


def count_terms(
    texts: DataFrame, text_col: str, keys: list[str], stemmed: bool = False
) -> DataFrame:
    """Tokenize ``text_col`` and compute the ``term_freq`` of each ``term`` per key.

    With ``stemmed``, possessives and Russian stop words are also removed and words are reduced to their stems.
    Each distinct word is stemmed only once.
    """
    if not stemmed:
        return _compute_term_frequencies(texts, terms(col(text_col)), keys)
    stop_words = [
        *ENGLISH_STOP_WORDS,
        *StopWordsRemover.loadDefaultStopWords("russian"),
    ]
    word_counts = materialize(
        _compute_term_frequencies(
            texts, terms(strip_possessives(col(text_col)), stop_words), keys
        )
    )
    stems = word_counts.select("term").distinct().withColumn("stem", stem(col("term")))
    by_stem = skew_join(word_counts, stems, "term").groupBy(
        *keys, col("stem").alias("term")
    )
    return by_stem.agg(F.sum("term_freq").alias("term_freq"))


def extract_field_texts(films: DataFrame, links: DataFrame) -> DataFrame:
    """Return each film's searchable texts. Crew names stay one per row to avoid collecting a whole cast into one value."""
    film_texts = films.unpivot(
        "film_id", ["title", "description"], "field_name", "text"
    )
    crew = links.filter(col("link_role").isin(*CREW_FIELDS)).join(
        films, "film_id", "left_semi"
    )
    field_name = translate(col("link_role"), CREW_FIELDS).alias("field_name")
    return film_texts.unionByName(
        crew.select("film_id", field_name, col("target_name").alias("text"))
    )


def build_index(
    films: DataFrame, links: DataFrame, stemmed: bool = False
) -> SearchIndex:
    """Index the titles, descriptions and crew names of the catalogue."""
    field_film_key = ["field_name", "film_id"]
    term_counts = materialize(
        count_terms(extract_field_texts(films, links), "text", field_film_key, stemmed)
    )
    field_lengths = materialize_with_size(
        term_counts.groupBy(*field_film_key).agg(
            F.sum("term_freq").alias("field_length")
        )
    )
    postings = term_counts.join(field_lengths.join_side, field_film_key)
    film_details = films.select("film_id", "title", "rating")
    return SearchIndex(
        postings,
        _compute_doc_frequencies(term_counts),
        _compute_field_totals(field_lengths.rows),
        film_details,
        stemmed,
    )


def update_index_statistics(
    index: SearchIndex, removed_postings: DataFrame, added_index: SearchIndex
) -> tuple[DataFrame, DataFrame]:
    """Return the ``terms`` and ``fields`` statistics after replacing ``removed_postings`` with the postings of ``added_index``."""

    def apply_deltas(
        keys: list[str],
        current_stats: DataFrame,
        removed_stats: DataFrame,
        added_stats: DataFrame,
    ) -> DataFrame:
        metric_cols = [name for name in added_stats.columns if name not in keys]
        deltas = added_stats.union(
            removed_stats.selectExpr(*keys, *[f"-{name}" for name in metric_cols])
        )
        totals = (
            current_stats.unionByName(deltas)
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in metric_cols])
        )
        return totals.filter(col(metric_cols[0]) > 0)

    removed_lengths = removed_postings.select(
        "field_name", "film_id", "field_length"
    ).distinct()
    return (
        apply_deltas(
            FIELD_TERM_KEY,
            index.terms,
            _compute_doc_frequencies(removed_postings),
            added_index.terms,
        ),
        apply_deltas(
            ["field_name"],
            index.fields,
            _compute_field_totals(removed_lengths),
            added_index.fields,
        ),
    )


def search(
    index: SearchIndex, phrases: DataFrame, count: int = 50, fuzzy: bool = False
) -> DataFrame:
    """Return the ``count`` most relevant films for each ``phrase``, with its total hit count."""
    hits = _score_hits(index, phrases, fuzzy)
    top_hits = get_top_n_rows(hits, ["phrase"], _relevance_order(), count)
    return top_hits.join(_count_hits(hits), "phrase").select(
        "phrase", "place", "film_id", "score", "total_hits"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a ``fault`` column to (phrase, page_size, page_number) requests: the rejection reason, or null if valid."""

    def is_int_in_range(col_name: str, max_value: int) -> Column:
        text = col(col_name).cast("string")
        return (
            text.rlike(r"\A[0-9]{1,9}\z") & text.try_cast("int").between(1, max_value)
        ).eqNullSafe(True)

    rejection_reason = (
        when(isnull("phrase"), "no_phrase")
        .when(~is_int_in_range("page_size", MAX_PAGE_SIZE), "bad_page_size")
        .when(~is_int_in_range("page_number", 10**9), "bad_page_number")
    )
    return requests.withColumn("fault", rejection_reason)


def build_result_pages(
    index: SearchIndex, requests: DataFrame, fuzzy: bool = True
) -> DataFrame:
    """For valid requests, return the ``films`` on the requested page and the next, with totals. Page depth is unlimited."""
    page_number_sql = "int(page_number)"
    with_next_page = requests.selectExpr(
        "phrase",
        "int(page_size)",
        f"explode(array({page_number_sql}, {page_number_sql} + 1))",
    ).toDF(*PAGE_KEY)
    page_keys = materialize(with_next_page.distinct())
    hits = _score_hits(index, page_keys.select("phrase").distinct(), fuzzy)
    pages = materialize(
        page_keys.join(_count_hits(hits), "phrase", "left").fillna(0, "total_hits")
    )

    non_empty_pages = pages.filter("(page_number - 1L) * page_size < total_hits")
    phrase_limits = non_empty_pages.groupBy("phrase").agg(
        expr("max(bigint(page_number) * page_size) AS depth"),
        collect_set("page_size").alias("sizes"),
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("phrase", "shard").orderBy(*_relevance_order())
    )
    shard_top_hits = materialize(
        skew_join(hits, phrase_limits, "phrase")
        .withColumn("place", rank_in_shard)
        .filter("place <= depth")
    )
    page_films = (
        row_number_in_groups(
            shard_top_hits.drop("place"), ["phrase"], {"place": _relevance_order()}
        )
        .selectExpr("phrase", "place", "film_id", "explode(sizes) AS page_size")
        .withColumn("page_number", page_number("place", "page_size").cast("int"))
        .join(non_empty_pages, PAGE_KEY, "left_semi")
        .join(index.films, "film_id")
        .groupBy(*PAGE_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(place, struct(film_id, title, rating) AS film))).film AS films"
            )
        )
    )
    return pages.join(page_films, PAGE_KEY, "left").select(
        *PAGE_KEY,
        "total_hits",
        page_number("greatest(total_hits, 1)", "page_size").alias("total_pages"),
        expr("coalesce(films, array()) AS films"),
    )


def _score_hits(index: SearchIndex, phrases: DataFrame, fuzzy: bool) -> DataFrame:
    """Compute the ``score`` of every film that matches each phrase, partitioned by ``shard``."""
    phrase_terms = materialize_with_size(
        count_terms(phrases, "phrase", ["phrase"], index.stemmed).toDF(
            "phrase", "query_term", "repeats"
        )
    )
    query_terms = phrase_terms.rows.selectExpr("query_term AS term").distinct()
    if fuzzy:
        term_matches = find_fuzzy_matches(
            query_terms, index.terms.select("term").distinct()
        )
    else:
        term_matches = query_terms.selectExpr(
            "term AS query_term", "term AS index_term", "0 AS edits"
        )
    field_scores = [
        f"{boost} * sum(repeats * {field})" for field, boost in FIELD_BOOSTS.items()
    ]
    return (
        _score_terms(
            index,
            materialize_with_size(
                term_matches.withColumnRenamed("index_term", "term").join(
                    index.terms, "term"
                )
            ),
        )
        .join(phrase_terms.join_side, "query_term")
        .groupBy("shard", "phrase", "film_id")
        .agg(expr(f"greatest({', '.join(field_scores)}) AS score"))
        .withColumn("relevance", F.round("score", 6))
    )


def _score_terms(index: SearchIndex, term_matches: SizedDataFrame) -> DataFrame:
    """Compute BM25 scores per (query term, film), with one column per field, partitioned by ``shard``.

    Each term is scored once per film, regardless of how many phrases contain it.
    """
    score_sql = f"""
        ln(1 + (film_count - doc_freq + 0.5D) / (doc_freq + 0.5D)) * ({K1}D + 1) * term_freq
        / (term_freq + {K1}D * (1 - {B}D + {B}D * field_length / (total_length / film_count)))
        * (1 - edits / length(query_term))"""
    postings = index.postings
    num_shards = get_shuffle_partitions(index.postings.sparkSession)
    if term_matches.size_bytes <= SMALL_TERM_SET_BYTES:
        postings = postings.filter(
            col("term").isin(sorted({row.term for row in term_matches.rows.collect()}))
        )
    return (
        postings.join(term_matches.join_side, FIELD_TERM_KEY)
        .join(broadcast(index.fields), "field_name")
        .selectExpr(
            "*",
            f"{score_sql} AS score",
            f"int(pmod(xxhash64(film_id), {num_shards})) AS shard",
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "query_term", "film_id")
        .agg(
            *[
                expr(f"max(score) FILTER (WHERE field_name = '{field}') AS {field}")
                for field in FIELD_BOOSTS
            ]
        )
    )


def _relevance_order() -> list[Column | str]:
    return [desc("relevance"), "film_id"]


def _count_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("phrase").agg(F.count("*").alias("total_hits"))


def _compute_doc_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*FIELD_TERM_KEY).agg(F.count("*").alias("doc_freq"))


def _compute_field_totals(field_lengths: DataFrame) -> DataFrame:
    aggregations = F.count("*").alias("film_count"), F.sum("field_length").alias(
        "total_length"
    )
    return field_lengths.groupBy("field_name").agg(*aggregations)


def _compute_term_frequencies(
    texts: DataFrame, tokens: Column, keys: list[str]
) -> DataFrame:
    occurrences = texts.select(*keys, explode(tokens).alias("term"))
    return occurrences.groupBy(*keys, "term").agg(F.count("*").alias("term_freq"))
