"""Test ratings, bookmarks, reviews and votes against a reference service that processes calls sequentially."""

import random
from dataclasses import dataclass, field

import pytest

from reelwright.operators import reviews
from reelwright.plans import community
from reelwright.plans.bulk_load import LOAD_TARGETS, load_community_csv
from reelwright.sources.delimited import write_csv
from reelwright.sources.store import Store
from tests.builders import ago, fill_defaults
from tests.comparison import assert_same_rows, collect_dicts, source_rows, values


@dataclass
class Service:
    ratings: dict = field(default_factory=dict)
    bookmarks: dict = field(default_factory=dict)
    reviews: dict = field(default_factory=dict)
    review_votes: dict = field(default_factory=dict)
    used_ids: set = field(default_factory=set)

    @classmethod
    def after(cls, calls: list[dict]) -> "Service":
        service = cls()
        for _, call in sorted(
            {(call["called_at"], call["call_id"]): call for call in calls}.items()
        ):
            service.take(**call)
        return service

    def take(
        self,
        call_id,
        called_at,
        kind,
        user_id,
        film_id,
        review_id,
        score,
        title,
        review_text,
    ) -> None:
        key_fields = {"user_id": user_id, "film_id": film_id}
        text_fields = {"title": title, "review_text": review_text}
        timestamps = {"created_at": called_at, "updated_at": called_at}
        review = self.reviews.get(review_id)
        is_author = review is not None and review["user_id"] == user_id
        if kind == "rate" and film_id is not None and score in range(11):
            row = self.ratings.setdefault((user_id, film_id), key_fields | timestamps)
            row.update(score=score, updated_at=called_at)
        elif kind == "bookmark" and film_id is not None:
            self.bookmarks.setdefault(
                (user_id, film_id), key_fields | {"created_at": called_at}
            )
        elif kind in ("unrate", "unbookmark"):
            (self.ratings if kind == "unrate" else self.bookmarks).pop(
                (user_id, film_id), None
            )
        elif kind == "review":
            has_review = any(
                (row["user_id"], row["film_id"]) == (user_id, film_id)
                for row in self.reviews.values()
            )
            if (
                None not in (review_id, film_id)
                and review_text
                and review_id not in self.used_ids
                and not has_review
            ):
                self.reviews[review_id] = (
                    {"review_id": review_id} | key_fields | text_fields | timestamps
                )
            self.used_ids.add(review_id)
        elif kind == "edit_review" and is_author and review_text != "":
            updates = {
                name: text for name, text in text_fields.items() if text is not None
            }
            if review | updates != review:
                review.update(updates, updated_at=called_at)
        elif kind == "delete_review" and is_author:
            del self.reviews[review_id]
            self.review_votes = {
                key: vote
                for key, vote in self.review_votes.items()
                if key[1] != review_id
            }
        elif kind == "vote" and review and score in (1, -1):
            vote_key_fields = {"user_id": user_id, "review_id": review_id}
            row = self.review_votes.setdefault(
                (user_id, review_id), vote_key_fields | timestamps
            )
            row.update(score=score, updated_at=called_at)
        elif kind == "unvote":
            self.review_votes.pop((user_id, review_id), None)


def generate_overlapping_calls() -> list[dict]:
    """Generate synthetic calls for a small set of users and films so that every rule is exercised many times."""
    rng, calls = random.Random(9), []
    for index in range(150):
        author = f"u{rng.randrange(8)}"
        start_hours_ago = 1000 - 5 * index
        review_id = rng.choice([f"r{index}"] * 8 + [f"r{rng.randrange(150)}", None])
        kinds = [
            "delete_review",
            "edit_review",
            "edit_review",
            "vote",
            "vote",
            "unvote",
            "rate",
            "rate",
            "unrate",
        ]
        for kind in ["review", *rng.sample([*kinds, "bookmark", "unbookmark"], 8)]:
            call = {
                "kind": kind,
                "called_at": ago(
                    hours=start_hours_ago
                    - (0 if kind == "review" else rng.randrange(-10, 120, 10))
                ),
                "user_id": author if rng.random() < 0.85 else f"u{rng.randrange(8)}",
                "film_id": rng.choice([None, *"aaabbbccc"]),
                "review_id": review_id,
                "score": rng.choice([None, -1, -1, 1, 1, 10, 11]),
                "title": rng.choice([None, None, "", "x"]),
                "review_text": rng.choice([None, "", *"xxxxxyy"]),
            }
            calls.append(call)
    return fill_defaults("community_calls", calls)


@pytest.mark.parametrize(
    "merged",
    [community.RATINGS, community.BOOKMARKS, community.REVIEWS, community.VOTES],
    ids=lambda table: table.name,
)
def test_merge_handles_late_and_duplicate_calls(spark, table, target_dir, merged):
    calls = generate_overlapping_calls()
    random.Random(10).shuffle(calls)
    store, loaded_calls = Store(spark, target_dir), []
    for batch in (calls[:900] + calls[:50], calls[850:1320], calls[1300:]):
        merged.merge(store, table("community_calls", batch))
        loaded_calls += batch
        expected = getattr(Service.after(loaded_calls), merged.name).values()
        assert expected
        assert_same_rows(collect_dicts(merged.stored(store).read()), expected)
    version = store.version
    merged.merge(store, table("community_calls", calls))
    assert store.version == version
    invalid_call_ids = values(store.read(f"{merged.name}_invalid_calls"), "call_id")
    assert 0 < len(invalid_call_ids) == len(set(invalid_call_ids))


@pytest.mark.parametrize(
    "merged", [community.RATINGS, community.BOOKMARKS], ids=lambda table: table.name
)
def test_recent_batch_reads_only_recent_journal_partitions(
    spark, table, target_dir, monkeypatch, merged
):
    calls = generate_overlapping_calls()
    store = Store(spark, target_dir)
    scanned = set()
    late_calls = [
        call
        for call in calls
        if call["called_at"] > ago(days=11) and call["call_id"] % 2
    ]
    merged.merge(
        store,
        table("community_calls", [call for call in calls if call not in late_calls]),
    )
    read_folders = store.read_folders
    monkeypatch.setattr(
        store,
        "read_folders",
        lambda name, parts: scanned.update(parts) or read_folders(name, parts),
    )
    merged.merge(store, table("community_calls", late_calls))
    assert_same_rows(
        collect_dicts(merged.stored(store).read()),
        getattr(Service.after(calls), merged.name).values(),
    )
    assert (
        min(
            folder.rpartition("=")[2]
            for folder in scanned
            if folder.startswith(merged.journal)
        )
        == "2025-03-03"
    )


@pytest.mark.parametrize(
    "merged", [community.REVIEWS, community.VOTES], ids=lambda table: table.name
)
def test_merge_prunes_journal_partitions_before_oldest_affected_review(
    spark, table, target_dir, monkeypatch, merged
):
    def make_call(
        kind: str, days: int, review_id: str, film_id: str | None = None
    ) -> dict:
        ids = {"user_id": "u", "review_id": review_id, "film_id": film_id}
        return ids | {
            "kind": kind,
            "called_at": ago(days=days),
            "title": "",
            "review_text": f"day {days}",
            "score": 1,
        }

    history = [
        make_call("review", 60, "old", "a"),
        make_call("vote", 50, "old"),
        make_call("vote", 40, "new"),
    ]
    history += [make_call("review", 10, "new", "b"), make_call("vote", 9, "new")]
    recent = [
        make_call("edit_review", 1, "new"),
        make_call("vote", 1, "new"),
        make_call("review", 1, "rival", "b"),
    ]
    orphaned = [make_call("edit_review", 1, "unknown"), make_call("vote", 1, "unknown")]
    calls = fill_defaults("community_calls", history + recent + orphaned)
    store = Store(spark, target_dir)
    scanned = set()
    merged.merge(store, table("community_calls", calls[:5]))
    read_folders = store.read_folders
    monkeypatch.setattr(
        store,
        "read_folders",
        lambda name, parts: scanned.update(parts) or read_folders(name, parts),
    )
    for batch in (calls[5:8], calls[8:]):
        merged.merge(store, table("community_calls", batch))
    assert_same_rows(
        collect_dicts(merged.stored(store).read()),
        getattr(Service.after(calls), merged.name).values(),
    )
    assert (
        min(
            folder.rpartition("=")[2]
            for folder in scanned
            if folder.startswith(merged.journal)
        )
        == "2025-03-03"
    )


def test_one_active_review_per_user_and_film(table, any_group_size):
    calls = generate_overlapping_calls()
    active_reviews = reviews.get_active_reviews(table("community_calls", calls))
    assert values(active_reviews, "review_id") == sorted(Service.after(calls).reviews)


@pytest.fixture(scope="module")
def service(source_dir) -> Service:
    return Service.after(source_rows(source_dir, "community_calls"))


def test_reviews_merge_matches_reference_service(spark, source_dir, service):
    assert_same_rows(
        collect_dicts(community.reviews_merge(spark, source_dir)),
        service.reviews.values(),
    )


def test_review_votes_merge_matches_reference_service(spark, source_dir, service):
    assert_same_rows(
        collect_dicts(community.review_votes_merge(spark, source_dir)),
        service.review_votes.values(),
    )


def test_review_pages(spark, source_dir, service):
    scores = {review_id: [] for review_id in service.reviews}
    for vote in service.review_votes.values():
        scores[vote["review_id"]].append(vote["score"])
    sort_keys = [
        lambda key: service.reviews[key]["created_at"],
        lambda key: scores[key].count(1),
        lambda key: sum(scores[key]),
    ]
    expected = []
    for review_id, review in sorted(service.reviews.items()):
        film_review_ids = sorted(
            key
            for key, other in service.reviews.items()
            if other["film_id"] == review["film_id"]
        )
        ranks = [
            sorted(film_review_ids, key=sort_key, reverse=True).index(review_id) + 1
            for sort_key in sort_keys
        ]
        vote_counts = scores[review_id].count(1), scores[review_id].count(-1)
        pagination = (
            (ranks[0] + 19) // 20,
            len(film_review_ids),
            (len(film_review_ids) + 19) // 20,
        )
        expected.append(
            (review_id, review["film_id"], *vote_counts, *ranks, *pagination)
        )
    pages = community.review_pages(spark, source_dir)
    assert values(pages, *pages.columns) == expected


def test_csv_load_preserves_text_and_quarantines_invalid_rows(
    spark, table, tmp_path, target_dir
):
    # Synthetic strings covering CSV parsing edge cases.
    texts = [
        " a, b ",
        '"',
        '""',
        'say "hi"\\',
        '\\"',
        "one\r\ntwo\rthree\n",
        "\n",
        " ",
        "#x",
        "null",
    ]
    texts += ["﻿é🎬\0", "x" * 50_000]
    rows = [
        {
            "review_id": "r",
            "film_id": "f",
            "review_text": text,
            "called_at": ago(microseconds=1),
        }
        for text in texts
    ]
    calls = table(
        "community_calls",
        [*rows, {"review_id": "r", "film_id": "f", "review_text": "", "score": 11}],
    )
    for name, target in LOAD_TARGETS.items():
        target_calls = calls if name == "reviews" else calls.filter("score = 11")
        write_csv(
            target_calls.select(*target.columns).coalesce(1),
            str(tmp_path / "csv" / name),
        )
    (tmp_path / "csv" / "bookmarks" / "by_hand.csv").write_text(
        "not a number,u,yesterday,f\n"
    )
    loaded = load_community_csv(spark, str(tmp_path / "csv"), target_dir)
    actual = values(
        loaded.filter("target = 'reviews'"), "call_id", "review_text", "called_at"
    )
    assert actual == [
        (call_id, text, ago(microseconds=1)) for call_id, text in enumerate(texts)
    ]
    assert values(
        Store(spark, target_dir).read("rejected_rows"), "target", "rejection"
    ) == [
        ("bookmarks", "malformed"),
        ("film_scores", "out_of_range"),
        ("review_likes", "out_of_range"),
        ("reviews", "missing_value"),
    ]
