"""Jobs that index the catalogue and run the search queries found in the access log.

Given a store, search jobs read its index as of the last build or sync, and build one only if it is missing.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators import logs, search, typos
from reelwright.plans.catalogue import sync_changes
from reelwright.session import materialize, run_concurrently
from reelwright.sources.store import Store, Write
from reelwright.sources.stored_index import StoredIndex
from reelwright.sources.tables import read_table_for_parsing, read_table

INDEX_ENTRY_COLUMNS = [
    "field_name",
    "term",
    "film_id",
    "term_freq",
    "field_length",
    "doc_freq",
]


def sync_index(
    stored_index: StoredIndex, films: DataFrame, links: DataFrame, as_of: datetime
) -> None:
    """Reindex the films that changed since the index's watermark, and update the index statistics."""

    def build_writes(
        changed_films: DataFrame, changed_film_links: DataFrame, run_no: int
    ) -> list[Write]:
        return stored_index.upsert(
            search.build_index(changed_films, changed_film_links, stored_index.stemmed),
            run_no,
        )

    sync_changes(
        stored_index.store, stored_index.name, films, links, as_of, build_writes
    )


def serve_requests(stored_index: StoredIndex, requests: DataFrame) -> DataFrame:
    """Return result pages for (phrase, page_size, page_number) rows; invalid ones go to ``ignored_search_requests``."""
    validated_df = materialize(search.validate_requests(requests))
    stored_index.store.save(
        "ignored_search_requests", validated_df.filter("fault IS NOT NULL")
    )
    return search.build_result_pages(
        stored_index.read(), validated_df.filter("fault IS NULL")
    )


def search_index_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    stemmed: bool = False,
) -> DataFrame:
    """Build and store the catalogue's inverted index with the statistics needed for ranking."""
    return (
        _get_or_build_index(spark, source_dir, target_dir, stemmed, rebuild=True)
        .read()
        .entries()
        .select(*INDEX_ENTRY_COLUMNS)
    )


def search_index_sync(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    first_load_days_ago: int = 7,
    stemmed: bool = True,
) -> DataFrame:
    """Incrementally sync catalogue changes to the stored index.

    An empty store gets an initial load as of ``first_load_days_ago`` days before ``as_of``.
    If the store also has an index with the opposite ``stemmed`` setting, that index is synced too.
    """
    store = Store(spark, target_dir)
    stored_index = StoredIndex(store, stemmed)
    other_index = StoredIndex(store, not stemmed)
    for sync_time in (as_of - timedelta(days=first_load_days_ago), as_of):
        sync_index(stored_index, *_read_catalogue(spark, source_dir), sync_time)
    if other_index.exists():
        sync_index(other_index, *_read_catalogue(spark, source_dir), as_of)
    return (
        stored_index.read()
        .entries()
        .selectExpr(*INDEX_ENTRY_COLUMNS, "film_count AS field_films", "loaded_by")
    )


def film_search_ranked(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, count: int = 50
) -> DataFrame:
    """Return the most relevant films for each logged search phrase."""
    return _search_logged_phrases(spark, source_dir, target_dir, count)


def film_search_fuzzy(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, count: int = 50
) -> DataFrame:
    """Search for each logged phrase, using fuzzy matching to tolerate typos."""
    return _search_logged_phrases(spark, source_dir, target_dir, count, fuzzy=True)


def film_search_stemmed(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    count: int = 50,
    fuzzy: bool = False,
) -> DataFrame:
    """Search for each logged phrase with stemming, so inflected English and Russian forms and possessives match."""
    return _search_logged_phrases(
        spark, source_dir, target_dir, count, stemmed=True, fuzzy=fuzzy
    )


def film_search_pages(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the requested and next page of each logged search, using the stored stemmed index and fuzzy matching."""
    requests = logs.extract_search_requests(
        read_table(spark, source_dir, "container_logs")
    )
    return serve_requests(
        _get_or_build_index(spark, source_dir, target_dir, stemmed=True), requests
    )


def search_term_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the catalogue terms within the allowed edit distance of each query term."""
    field_texts = search.extract_field_texts(*_read_catalogue(spark, source_dir))
    return typos.find_fuzzy_matches(
        search.count_terms(_read_search_phrases(spark, source_dir), "phrase", []),
        search.count_terms(field_texts, "text", []),
    )


def _search_logged_phrases(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    count: int,
    stemmed: bool = False,
    fuzzy: bool = False,
) -> DataFrame:
    def load_index() -> search.SearchIndex:
        if target_dir is None:
            return search.build_index(*_read_catalogue(spark, source_dir), stemmed)
        return _get_or_build_index(spark, source_dir, target_dir, stemmed).read()

    return search.search(
        *run_concurrently(
            spark,
            load_index,
            lambda: materialize(_read_search_phrases(spark, source_dir)),
        ),
        count,
        fuzzy
    )


def _get_or_build_index(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    stemmed: bool,
    rebuild: bool = False,
) -> StoredIndex:
    stored_index = StoredIndex(Store(spark, target_dir), stemmed)
    if rebuild or not stored_index.exists():
        stored_index.store.commit(
            *stored_index.overwrite(
                search.build_index(*_read_catalogue(spark, source_dir), stemmed)
            )
        )
    return stored_index


def _read_catalogue(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table_for_parsing(spark, source_dir, "films"), read_table(
        spark, source_dir, "film_links"
    )


def _read_search_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs.extract_search_phrases(read_table(spark, source_dir, "container_logs"))
