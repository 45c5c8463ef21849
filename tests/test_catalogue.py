import random
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from reelwright.operators import catalogue, recommendations
from reelwright.operators.similarity import find_similar_films
from reelwright.plans.catalogue import document_table, sync_documents
from reelwright.sources.store import Store
from tests.builders import NOW, ago, genre
from tests.comparison import values


def test_documents_must_match_declared_schema(table):
    documents = catalogue.film_documents(
        table("films", [{"title": None}]), table("film_links", [])
    )
    with pytest.raises(ValueError, match="exactly these fields"):
        catalogue.validate_documents(documents.withColumn("extra", lit(1)))
    with pytest.raises(PySparkException, match="lacks its id or title"):
        catalogue.validate_documents(documents).collect()


def test_failed_sync_resumes_with_original_window(spark, table, target_dir):
    films = [{}, {"modified": ago(days=2)}, {"modified": ago(hours=1)}, {}]
    links = table("film_links", [genre("f3", "late", created=ago(days=2))])

    def run_sync(rows: list[dict], as_of) -> list[int]:
        store = Store(spark, target_dir)
        sync_documents(store, table("films", rows), links, as_of)
        return [
            run_id
            for _, run_id in values(
                document_table(store).read(), "film_id", "loaded_by"
            )
        ]

    assert run_sync(films, ago(days=3)) == [1, 1, 1, 1]
    with pytest.raises(PySparkException):
        run_sync([film | {"title": None} for film in films], ago(days=1))
    assert run_sync(films, NOW) == [1, 2, 1, 2]
    assert run_sync(films, NOW) == [1, 2, 3, 2]
    assert run_sync(films, NOW) == [1, 2, 3, 2]


def test_film_pagination_and_sorting(table, any_group_size):
    films = table(
        "films",
        [{"film_id": f"f{n:02}", "rating": n % 10 if n else None} for n in range(65)],
    )
    get_page = partial(
        catalogue.film_page,
        films,
        table("film_links", [genre(f"f{n:02}", "action") for n in (0, 5, 7)]),
    )
    assert [
        get_page(page_no=page_no, page_size=20).count() for page_no in (3, 4, 5)
    ] == [20, 5, 0]
    assert get_page(page_size=10).select("total_films", "total_pages").first() == (
        65,
        7,
    )
    for sort, expected in {
        "-rating": [7, 5, None],
        "+rating": [5, 7, None],
        "title": [None, 5, 7],
    }.items():
        assert [
            row.rating for row in get_page(sort, genre_id="action").collect()
        ] == expected


def test_admin_filter_matches_text_literally(table):
    films = table(
        "films", [{"title": "100% ЁЖ"}, {"description": "100 ёж"}, {"film_id": "0% ёж"}]
    )
    assert values(
        catalogue.filter_films(films, table("film_links", []), text="0% Ёж"), "film_id"
    ) == ["0% ёж", "f0"]


@pytest.mark.parametrize("most_genres", [3, 30])
def test_similar_films_match_brute_force_result(table, most_genres):
    rng = random.Random(7)
    ratings = {f"f{n}": rng.choice([None, 1.0, 5.0, 9.0]) for n in range(60)}
    genres = {
        film: set(rng.sample(range(40), rng.choice([0, 1, 2, most_genres])))
        for film in [*ratings, "gone"]
    }
    expected = []
    for film in sorted(ratings):
        candidates = [
            other for other in ratings if other != film and genres[film] & genres[other]
        ]
        top_rated = sorted(
            candidates, key=lambda other: (-(ratings[other] or 0), other)
        )[:4]
        expected += [
            (film, rank, other, len(candidates))
            for rank, other in enumerate(top_rated, 1)
        ]
    similar_films = find_similar_films(
        table(
            "films",
            [{"film_id": film, "rating": rating} for film, rating in ratings.items()],
        ),
        table(
            "film_links",
            [
                genre(film, str(genre_id))
                for film, ids in genres.items()
                for genre_id in ids
            ],
        ),
        count=4,
    )
    assert (
        values(similar_films, "film_id", "place", "similar_film_id", "total_similar")
        == expected
    )


def test_recommends_top_unseen_film_for_any_history_size(table, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_ROW", 7)
    films = table("films", [{"rating": 50.0 - n} for n in range(30)])
    links = table("film_links", [genre(f"f{n}", "drama") for n in range(30)])
    watched = {"all": range(30), "most": range(29), "one": [0], "gaps": [0, 1, 3]}
    events = table(
        "user_events",
        [
            {"user_id": user, "film_id": f"f{n}"}
            for user in watched
            for n in watched[user]
        ],
    )
    alternatives = recommendations.recommend_alternatives(
        events.filter("film_id = 'f0'"), events, films, links
    )
    expected = {"all": None, "most": "f29", "one": "f1", "gaps": "f2"}
    assert dict(values(alternatives, "user_id", "alternative_film_id")) == expected
