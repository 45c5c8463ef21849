"""Jobs for ratings, bookmarks, reviews and votes. When given a store, the reports exclude the users purged from it."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from reelwright.clock import DEFAULT_AS_OF
from reelwright.functions.common import page_number
from reelwright.functions.times import week_start
from reelwright.operators import community, reviews
from reelwright.operators.community import USER_FILM_KEY
from reelwright.operators.keyed import union_all, anti_join
from reelwright.operators.ordering import row_number_in_groups
from reelwright.operators.reviews import USER_REVIEW_KEY
from reelwright.operators.skew import (
    SizedDataFrame,
    skew_join,
    materialize_with_size,
    filter_new_rows,
)
from reelwright.session import materialize
from reelwright.sources.arrivals import read_new_files
from reelwright.sources.kept_tables import current_table
from reelwright.sources.keyed_table import KeyedTable
from reelwright.sources.purges import exclude_purged_users
from reelwright.sources.store import (
    Store,
    Write,
    append,
    collect_partition_values,
    replace,
)
from reelwright.sources.tables import read_table

PAGE_SIZE = 20
REVIEW_KINDS = ("review", "edit_review", "delete_review")
# The merge jobs load calls at least this old first, then the newer ones as an incremental batch.
INCREMENT = timedelta(days=1)


@dataclass(frozen=True)
class ReviewHistory:
    """``attempts`` holds the ids and week of each create-review call; ``since`` returns all calls from a given week onwards."""

    attempts: DataFrame
    since: Callable[[str], DataFrame]

    def rivals(self, review_refs: DataFrame) -> tuple[SizedDataFrame, DataFrame]:
        """Return the (user, film) keys of the referenced reviews, and the calls on all reviews with those keys.

        A call has no effect before its review is created, so partitions older than the earliest review are pruned.
        """
        affected_keys = materialize_with_size(
            _filter_calls_by_review(self.attempts, review_refs)
            .select(*USER_FILM_KEY)
            .dropna()
            .distinct()
        )
        review_ids = materialize_with_size(
            self.attempts.join(affected_keys.join_side, USER_FILM_KEY, "left_semi")
            .select("review_id")
            .distinct()
        )
        weeks = collect_partition_values(
            self.attempts.join(review_ids.join_side, "review_id", "left_semi"), "week"
        )
        return affected_keys, self.since(min(weeks, default=str(date.max))).join(
            review_ids.join_side, "review_id", "left_semi"
        )


@dataclass(frozen=True)
class CallTable:
    """A table derived from calls of the given ``kinds``; ``derive`` computes its rows from those calls.

    If a key's row summarises its full history, as for ratings, a batch only needs the journal from the
    batch's earliest week onwards. Otherwise ``narrow`` takes the review history and the new calls, and
    returns the affected keys together with the calls needed to recompute them.

    Users mostly update recent rows, so the table is partitioned by the week of each row's last change.
    """

    name: str
    keys: list[str]
    kinds: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame]
    narrow: (
        Callable[[ReviewHistory, DataFrame], tuple[SizedDataFrame, DataFrame]] | None
    ) = None
    changed_at: str = "updated_at"

    @property
    def journal(self) -> str:
        return f"{self.name}_calls"

    @property
    def attempts(self) -> str:
        return f"{self.name}_attempts"

    @property
    def quarantine(self) -> str:
        return f"{self.name}_invalid_calls"

    def stored(self, store: Store) -> KeyedTable:
        return KeyedTable(
            store,
            self.name,
            self.keys,
            partition_by=f"trunc({self.changed_at}, 'week')",
            indexed=True,
        )

    def merge(self, store: Store, batch: DataFrame) -> None:
        """Merge a batch of calls into the stored table.

        Calls are journaled by week and the affected keys are recomputed, so late-arriving calls are
        applied in event-time order and replays are idempotent. Invalid calls are quarantined.
        """
        table = self.stored(store)
        new_calls = batch.filter(col("kind").isin(*self.kinds)).withColumn(
            "week", week_start("called_at")
        )
        if table.exists():
            journaled_calls = store.read(
                self.journal, collect_partition_values(new_calls, "week")
            )
            unseen_calls = materialize_with_size(
                filter_new_rows(new_calls.distinct(), journaled_calls, "call_id"),
                self.keys,
            )
            if unseen_calls.is_empty:
                return
            new_calls = unseen_calls.rows
            if self.narrow:
                affected_keys, calls_to_replay = self.narrow(
                    self._review_history(store, new_calls), new_calls
                )
            else:
                affected_keys = unseen_calls
                calls_to_replay = self._recent_calls(store, unseen_calls)
            recomputed_rows = self.derive(materialize(calls_to_replay)).join(
                affected_keys.join_side, self.keys, "left_semi"
            )
            table_write = table.upsert(recomputed_rows, affected_keys)
        else:
            table_write = table.overwrite(self.derive(new_calls))
            new_calls = new_calls.distinct()
        invalid_calls = new_calls.filter(
            ~coalesce(community.is_valid(*self.kinds), lit(False))
        ).drop("week")
        writes = [
            table_write,
            append(self.journal, new_calls, "week"),
            append(self.quarantine, invalid_calls),
        ]
        if self.narrow:
            writes.append(append(self.attempts, _attempts(new_calls)))
        store.commit(*writes)

    def forget(self, store: Store, users: DataFrame) -> list[Write]:
        """Return the writes that purge these users' calls from the journal and side tables, and rebuild the table."""
        table = self.stored(store)
        if not table.exists():
            return []
        table_names = filter(store.has, [self.journal, self.attempts, self.quarantine])
        retained_dfs = {
            name: anti_join(store.read(name), users, ["user_id"])
            for name in table_names
        }
        writes = [
            replace(name, df, store.partition_column(name))
            for name, df in retained_dfs.items()
        ]
        return [table.overwrite(self.derive(retained_dfs[self.journal])), *writes]

    def _journal_since(self, store: Store, first_week: str) -> DataFrame:
        return store.read(
            self.journal,
            {week for week in store.partitions(self.journal) if week >= first_week},
        )

    def _recent_calls(self, store: Store, new_calls: SizedDataFrame) -> DataFrame:
        """Return the calls on the affected keys from the batch's earliest week on, with stored rows replacing older history."""
        recent_journal = self._journal_since(
            store, min(collect_partition_values(new_calls.rows, "week"))
        )
        snapshot_calls = community.snapshot_to_calls(
            self.stored(store).lookup(new_calls), self.kinds[0]
        )
        return union_all(
            [
                new_calls.rows,
                recent_journal.join(new_calls.join_side, self.keys, "left_semi"),
                snapshot_calls,
            ]
        )

    def _review_history(self, store: Store, new_calls: DataFrame) -> ReviewHistory:
        attempts = store.read(self.attempts).unionByName(_attempts(new_calls))
        return ReviewHistory(
            attempts,
            lambda week: self._journal_since(store, week).unionByName(new_calls),
        )


def _attempts(calls: DataFrame) -> DataFrame:
    return calls.filter("kind = 'review' AND review_id IS NOT NULL").select(
        "review_id", *USER_FILM_KEY, "week"
    )


def _get_affected_votes(
    history: ReviewHistory, new_calls: DataFrame
) -> tuple[SizedDataFrame, DataFrame]:
    """Return the keys of new votes and of votes on reviews whose status may have changed, and the calls to recompute them."""
    is_vote = col("kind").isin("vote", "unvote")
    _, affected_calls = history.rivals(new_calls.filter(~is_vote))
    affected_keys = materialize_with_size(
        affected_calls.unionByName(new_calls)
        .filter(is_vote)
        .select(*USER_REVIEW_KEY)
        .dropna()
        .distinct()
    )
    _, calls = history.rivals(affected_keys.rows)
    votes = calls.filter(is_vote).join(
        affected_keys.join_side, USER_REVIEW_KEY, "left_semi"
    )
    return affected_keys, calls.filter(~is_vote).unionByName(votes)


def _filter_calls_by_review(calls: DataFrame, review_refs: DataFrame) -> DataFrame:
    return skew_join(
        calls, review_refs.select("review_id").distinct(), "review_id", "left_semi"
    )


RATINGS = CallTable("ratings", USER_FILM_KEY, ("rate", "unrate"), community.ratings)
BOOKMARKS = CallTable(
    "bookmarks",
    USER_FILM_KEY,
    ("bookmark", "unbookmark"),
    community.bookmarks,
    changed_at="created_at",
)
REVIEWS = CallTable(
    "reviews",
    USER_FILM_KEY,
    REVIEW_KINDS,
    lambda calls: reviews.reviews(calls, reviews.get_active_reviews(calls)),
    ReviewHistory.rivals,
)
VOTES = CallTable(
    "review_votes",
    USER_REVIEW_KEY,
    (*REVIEW_KINDS, "vote", "unvote"),
    lambda calls: reviews.get_current_votes(calls, reviews.get_active_reviews(calls)),
    _get_affected_votes,
)
CALL_TABLES = (RATINGS, BOOKMARKS, REVIEWS, VOTES)


def ratings_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge rating calls into the table of current scores."""
    return _merge_new_calls(RATINGS, spark, source_dir, target_dir, as_of)


def bookmarks_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Merge bookmark calls into the bookmark table, and paginate each user's bookmarks newest first."""
    merged_df = _merge_new_calls(BOOKMARKS, spark, source_dir, target_dir, as_of)
    ranked_df = row_number_in_groups(
        merged_df,
        ["user_id"],
        {"place": [desc("created_at"), "film_id"]},
        "total_bookmarks",
    )
    return ranked_df.select(
        *USER_FILM_KEY,
        "created_at",
        "place",
        page_number("place", page_size).alias("page_no"),
        "total_bookmarks",
        page_number("total_bookmarks", page_size).alias("total_pages"),
    )


def reviews_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge review calls into the review table: one review per user and film, editable only by its author."""
    return _merge_new_calls(REVIEWS, spark, source_dir, target_dir, as_of)


def review_votes_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge review votes, keeping the latest per user and review. Deleting a review also deletes its votes."""
    return _merge_new_calls(VOTES, spark, source_dir, target_dir, as_of)


def film_rating_stats(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute the rating count, mean score, likes and dislikes for every film."""
    current_scores = community.latest_scores(_calls(spark, source_dir, target_dir))
    return community.rating_statistics(
        current_scores, read_table(spark, source_dir, "films")
    )


def user_ratings_in_range(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    low: int = 8,
    high: int = 10,
) -> DataFrame:
    """List for every user the films that they currently rate within a range of scores."""
    return community.ratings_in_range(
        community.latest_scores(_calls(spark, source_dir, target_dir)), low, high
    )


def review_pages(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    page_size: int = PAGE_SIZE,
    descending: bool = True,
) -> DataFrame:
    """Aggregate the votes per review, and paginate each film's reviews by date, likes and net rating."""
    calls = _calls(spark, source_dir, target_dir)
    active_reviews = reviews.get_active_reviews(calls)
    return reviews.paginate_reviews(
        active_reviews,
        reviews.get_current_votes(calls, active_reviews),
        page_size,
        descending,
    )


def community_integrity_check(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Audit the raw calls for duplicate keys, out-of-range scores and orphaned votes."""
    return community.integrity_report(_calls(spark, source_dir, target_dir))


def rating_delta_check(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare each film's totals before and after the last day's rating calls."""
    return community.rating_deltas(
        _calls(spark, source_dir, target_dir), as_of - INCREMENT
    )


def _calls(spark: SparkSession, source_dir: str, target_dir: str | None) -> DataFrame:
    return current_table(Store(spark, target_dir), source_dir, "community_calls")


def _merge_new_calls(
    table: CallTable,
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    as_of: datetime,
) -> DataFrame:
    """Merge the calls from unprocessed files. The files are checkpointed last, which is safe as the merge is idempotent."""
    store = Store(spark, target_dir)
    if new_files := read_new_files(store, source_dir, "community_calls", table.name):
        calls = exclude_purged_users(store, new_files.rows)
        is_recent = col("called_at") > as_of - INCREMENT
        for batch in (calls.filter(~is_recent), calls.filter(is_recent)):
            table.merge(store, batch)
        store.commit(*new_files.writes, marks=new_files.marks)
    return table.stored(store).read()
