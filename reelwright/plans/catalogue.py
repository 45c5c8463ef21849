"""Jobs that prepare the film catalogue for search and browsing."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelwright.clock import DEFAULT_AS_OF, parse_time
from reelwright.operators import catalogue, logs, similarity
from reelwright.session import materialize
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.store import Store, Write
from reelwright.sources.tables import read_table, read_tables

DOCUMENTS_TABLE = "film_documents"
SAVED_SEARCH = ("movie", "Everyday Tale", "SKA")
INITIAL_SYNC_STATE = {"mark": None, "window_end": None, "runs": 0}


def document_table(store: Store) -> KeyedTable:
    """Return the search document table, keyed by film."""
    return KeyedTable(store, DOCUMENTS_TABLE, ["film_id"])


def sync_changes(
    store: Store,
    state_key: str,
    films: DataFrame,
    links: DataFrame,
    as_of: datetime,
    build_writes: Callable[[DataFrame, DataFrame, int], list[Write]],
) -> None:
    """Commit ``build_writes(films, links, run_no)`` for the changes since the watermark stored under ``state_key``.

    The first run is a full load. The window end is saved before processing and the watermark
    advances atomically with the write, so an interrupted run resumes over the same window.
    """
    state = store.mark(state_key, INITIAL_SYNC_STATE)
    if state["window_end"] is None:
        if state["mark"] and parse_time(state["mark"]) >= as_of:
            return
        state = state | {"window_end": as_of.isoformat()}
        store.commit(marks={state_key: state})
    window_end = parse_time(state["window_end"])
    run_no = state["runs"] + 1
    if state["mark"] is None:
        films, links = (
            df.filter(col("created") <= window_end) for df in (films, links)
        )
    else:
        films = materialize(
            catalogue.changed_films(films, links, parse_time(state["mark"]), window_end)
        )
        links = links.join(films, "film_id", "left_semi")
    completed_state = {"mark": state["window_end"], "window_end": None, "runs": run_no}
    store.commit(
        *build_writes(films, links, run_no), marks={state_key: completed_state}
    )


def sync_documents(
    store: Store, films: DataFrame, links: DataFrame, as_of: datetime
) -> None:
    """Upsert the documents of the films that changed since the last run."""

    def build_writes(
        changed_films: DataFrame, film_links: DataFrame, run_no: int
    ) -> list[Write]:
        documents = catalogue.validate_documents(
            catalogue.film_documents(changed_films, film_links)
        )
        return [
            document_table(store).upsert(documents.withColumn("loaded_by", lit(run_no)))
        ]

    sync_changes(store, DOCUMENTS_TABLE, films, links, as_of, build_writes)


def film_documents_build(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Denormalise the whole catalogue into one nested search document per film."""
    documents = catalogue.film_documents(*_read_catalogue(spark, source_dir))
    table = document_table(Store(spark, target_dir))
    validated_documents = catalogue.validate_documents(documents).withColumn(
        "loaded_by", lit(0)
    )
    table.store.commit(table.overwrite(validated_documents))
    return table.read().drop("loaded_by")


def film_documents_incremental(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    first_load_days_ago: int = 7,
) -> DataFrame:
    """Incrementally update the search documents. An empty store is first loaded as of ``first_load_days_ago`` days earlier."""
    store = Store(spark, target_dir)
    films, links = _read_catalogue(spark, source_dir)
    for sync_time in (as_of - timedelta(days=first_load_days_ago), as_of):
        sync_documents(store, films, links, sync_time)
    return document_table(store).read()


def catalog_listing(
    spark: SparkSession, source_dir: str, page_size: int = catalogue.PAGE_SIZE
) -> DataFrame:
    """Export the paginated catalogue listing with distinct genre and crew names per film."""
    return catalogue.paginate_catalogue(*_read_catalogue(spark, source_dir), page_size)


def catalog_page(
    spark: SparkSession,
    source_dir: str,
    sort: str = "-rating",
    page_no: int = 1,
    page_size: int = catalogue.PAGE_SIZE,
    genre_id: str | None = None,
) -> DataFrame:
    """Return one page of the catalogue or of a genre, sorted by any film column, with total counts."""
    return catalogue.film_page(
        *_read_catalogue(spark, source_dir), sort, page_no, page_size, genre_id
    )


def catalog_admin_search(
    spark: SparkSession,
    source_dir: str,
    film_type: str | None = None,
    genre: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Filter the catalogue by type, genre and/or case-insensitive substring. With no filters, run the saved search."""
    filters = (
        SAVED_SEARCH if film_type is genre is text is None else (film_type, genre, text)
    )
    return catalogue.filter_films(*_read_catalogue(spark, source_dir), *filters)


def film_detail_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch the documents of all films that clients requested, and report the ids that do not exist."""
    request_counts = materialize(
        logs.count_film_requests(read_table(spark, source_dir, "container_logs"))
    )
    return catalogue.film_details(request_counts, *_read_catalogue(spark, source_dir))


def genre_browse(
    spark: SparkSession, source_dir: str, page_size: int = catalogue.PAGE_SIZE
) -> DataFrame:
    """Precompute the paginated film list, sorted by rating, for every genre and for the whole catalogue."""
    return catalogue.rank_films_by_genre(*_read_catalogue(spark, source_dir), page_size)


def similar_films(spark: SparkSession, source_dir: str, count: int = 50) -> DataFrame:
    """Precompute for every film the top-rated other films that share a genre with it."""
    return similarity.find_similar_films(*_read_catalogue(spark, source_dir), count)


def _read_catalogue(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return read_tables(spark, source_dir, "films", "film_links")
