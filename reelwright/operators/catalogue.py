"""Search documents and paginated listings for the film catalogue. Names are sorted by code point."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    exists,
    expr,
    lit,
    lower,
)
from pyspark.sql.types import DataType

from reelwright.functions.common import page_number
from reelwright.operators.dimensions import genre_links
from reelwright.operators.ordering import row_number_by_ranges
from reelwright.operators.skew import max_group_rows

PAGE_SIZE = 50
ALL_GENRES = "all"
# Maps each link role to its array column in the document; other roles are dropped.
CREW_LIST_COLUMNS = {"director": "directors", "actor": "actors", "writer": "writers"}
ROLE_LIST_COLUMNS = {"genre": "genres"} | CREW_LIST_COLUMNS

DOCUMENT_SCHEMA = ", ".join(
    [
        "film_id STRING, title STRING, description STRING, rating DOUBLE",
        *[
            f"{name} ARRAY<STRUCT<id: STRING, name: STRING>>"
            for name in ROLE_LIST_COLUMNS.values()
        ],
        *[f"{name}_names ARRAY<STRING>" for name in CREW_LIST_COLUMNS.values()],
    ]
)


def rating_sort_order() -> list[Column | str]:
    """Return the sort order for films: rating descending, nulls last, with ties broken by id."""
    return [desc_nulls_last("rating"), "film_id"]


def film_documents(films: DataFrame, links: DataFrame) -> DataFrame:
    """Build one nested document per film, with its genres and crew sorted by name."""
    documents = _with_role_lists(
        films.select("film_id", "title", "description", "rating"),
        links,
        "collect_list(struct(target_name, target_id))",
    )
    return documents.selectExpr(
        "film_id",
        "title",
        "description",
        "rating",
        *[
            f"transform({name}, link -> named_struct('id', link.target_id, 'name', link.target_name)) AS {name}"
            for name in ROLE_LIST_COLUMNS.values()
        ],
        *[f"{name}.target_name AS {name}_names" for name in CREW_LIST_COLUMNS.values()],
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Check that the schema matches ``DOCUMENT_SCHEMA`` exactly. A null id or title fails the job at execution time."""
    if (
        documents.schema.simpleString()
        != DataType.fromDDL(DOCUMENT_SCHEMA).simpleString()
    ):
        raise ValueError(f"Documents must have exactly these fields: {DOCUMENT_SCHEMA}")
    validated_id_expr = "if(film_id IS NULL OR title IS NULL, raise_error('A document lacks its id or title.'), film_id)"
    return documents.withColumn("film_id", expr(validated_id_expr))


def changed_films(
    films: DataFrame, links: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    """Return films whose latest change, to the film row or any of its links, falls in the window (after, until]."""
    changes = films.selectExpr("film_id", "modified AS changed_at").unionByName(
        links.selectExpr("film_id", "created AS changed_at")
    )
    latest_changes = (
        changes.filter(col("changed_at") > after)
        .groupBy("film_id")
        .agg(F.max("changed_at").alias("last"))
    )
    return films.join(
        latest_changes.filter(col("last") <= until), "film_id", "left_semi"
    )


def film_details(
    requested_ids: DataFrame, films: DataFrame, links: DataFrame
) -> DataFrame:
    """Look up the document for each requested ``film_id`` and add a ``found`` flag. Unknown ids get null fields."""
    documents = film_documents(
        films.join(requested_ids, "film_id", "left_semi"),
        links.join(requested_ids, "film_id", "left_semi"),
    )
    return requested_ids.join(documents, "film_id", "left").selectExpr(
        *requested_ids.columns, "title IS NOT NULL AS found", *documents.columns[1:]
    )


def paginate_catalogue(
    films: DataFrame, links: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the full catalogue by creation date descending, nulls first, with distinct names per role."""
    projected = films.select(
        "film_id", "title", "description", "creation_date", "rating", "film_type"
    )
    ranked = row_number_by_ranges(
        projected,
        [],
        [desc_nulls_first("creation_date"), "title", "film_id"],
        total="total",
    )
    return (
        _with_role_lists(ranked, links, "collect_set(target_name)")
        .withColumns(
            {
                "page_no": page_number("place", page_size),
                "total_pages": page_number("total", page_size),
            }
        )
        .selectExpr(
            "film_id",
            "place",
            "page_no",
            "total_pages",
            "if(page_no > 1, page_no - 1, NULL) AS prev_page",
            "if(page_no < total_pages, page_no + 1, NULL) AS next_page",
            "title",
            "coalesce(description, '') AS description",
            "string(creation_date) AS creation_date",
            "rating",
            "film_type",
            "genres",
            "actors",
            "directors",
            "writers",
        )
    )


def filter_films(
    films: DataFrame,
    links: DataFrame,
    film_type: str | None = None,
    genre: str | None = None,
    text: str | None = None,
) -> DataFrame:
    """Filter films by type, genre and a case-insensitive substring match on title, description or id."""
    if film_type is not None:
        films = films.filter(col("film_type") == film_type)
    if text is not None:
        search_fields = array("title", "description", "film_id")
        films = films.filter(
            exists(search_fields, lambda value: lower(value).contains(text.lower()))
        )
    genre_names = (
        genre_links(links)
        .groupBy("film_id")
        .agg(expr("sort_array(collect_list(target_name)) AS genres"))
    )
    matches = films.join(genre_names, "film_id", "left")
    if genre is not None:
        matches = matches.filter(array_contains("genres", genre))
    return matches.selectExpr(
        "film_id",
        "title",
        "creation_date",
        "rating",
        "coalesce(array_join(genres, ','), '') AS genre_names",
    )


def rank_films_by_genre(
    films: DataFrame, links: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Rank films by rating, both descending and ascending, within each genre and across the full catalogue."""
    film_ratings = films.select("film_id", "title", "rating")
    by_genre = film_ratings.join(
        genre_links(links).selectExpr("film_id", "target_id AS list_id"), "film_id"
    )
    list_entries = by_genre.unionByName(
        film_ratings.withColumn("list_id", lit(ALL_GENRES))
    )
    ranked_desc = row_number_by_ranges(
        list_entries,
        ["list_id"],
        rating_sort_order(),
        "place_desc",
        total="total_films",
    )
    return row_number_by_ranges(
        ranked_desc, ["list_id"], [asc_nulls_last("rating"), "film_id"], "place_asc"
    ).select(
        "list_id",
        "film_id",
        "title",
        "rating",
        "place_desc",
        "place_asc",
        page_number("place_desc", page_size).alias("page_no"),
        "total_films",
        page_number("total_films", page_size).alias("total_pages"),
    )


def film_page(
    films: DataFrame,
    links: DataFrame,
    sort: str = "-rating",
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    genre_id: str | None = None,
) -> DataFrame:
    """Return one page of film summaries, sorted by ``-column`` (descending) or ``+column`` (ascending), nulls last."""
    if genre_id is not None:
        films = films.join(
            genre_links(links).filter(col("target_id") == genre_id),
            "film_id",
            "left_semi",
        )
    direction = desc_nulls_last if sort.startswith("-") else asc_nulls_last
    sort_order = [direction(sort.lstrip("+-")), "film_id"]
    offset = (page_no - 1) * page_size
    if offset + page_size <= max_group_rows(films):
        page = films.orderBy(*sort_order).offset(offset).limit(page_size)
    else:
        # Avoid OFFSET for deep pages, because it sends every skipped row through a single task.
        ranked = row_number_by_ranges(films, [], sort_order)
        page = ranked.filter(
            col("place").between(offset + 1, offset + page_size)
        ).orderBy("place")
    with_total = page.select(
        "film_id",
        "title",
        "rating",
        films.agg(count("*")).scalar().alias("total_films"),
    )
    return with_total.withColumn("total_pages", page_number("total_films", page_size))


def _with_role_lists(films: DataFrame, links: DataFrame, agg_expr: str) -> DataFrame:
    """Add one sorted array column per role, aggregated with ``agg_expr``. Roles without links get an empty array."""
    role_lists = (
        links.filter(col("link_role").isin(*ROLE_LIST_COLUMNS))
        .groupBy("film_id")
        .agg(
            *[
                expr(f"{agg_expr} FILTER (WHERE link_role = '{role}') AS {name}")
                for role, name in ROLE_LIST_COLUMNS.items()
            ]
        )
    )
    return films.join(role_lists, "film_id", "left").withColumns(
        {
            name: expr(f"sort_array(coalesce({name}, array()))")
            for name in ROLE_LIST_COLUMNS.values()
        }
    )
