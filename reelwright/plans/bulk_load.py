"""Bulk load of ratings, bookmarks, reviews and votes from CSV files into typed tables."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from reelwright.operators.community import VALID_SCORE, VALID_VOTE
from reelwright.operators.keyed import union_all
from reelwright.sources.delimited import RAW_RECORD, read_csv
from reelwright.sources.store import Store, replace

COLUMN_TYPES = {
    "call_id": "BIGINT",
    "user_id": "STRING",
    "called_at": "TIMESTAMP",
    "film_id": "STRING",
    "review_id": "STRING",
    "score": "INT",
    "review_text": "STRING",
}


@dataclass(frozen=True)
class LoadTarget:
    """A target table: the CSV fields that follow the three common columns, and a SQL predicate that validates them."""

    fields: tuple[str, ...]
    check: str = "true"

    @property
    def columns(self) -> list[str]:
        return ["call_id", "user_id", "called_at", *self.fields]


LOAD_TARGETS = {
    "film_scores": LoadTarget(("film_id", "score"), VALID_SCORE),
    "bookmarks": LoadTarget(("film_id",)),
    "reviews": LoadTarget(("review_id", "film_id", "review_text")),
    "review_likes": LoadTarget(("review_id", "score"), VALID_VOTE),
}


def load_community_csv(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load one CSV directory per community table into ``imported_<table>``; invalid rows go to ``rejected_rows``."""
    store = Store(spark, target_dir)
    validated_dfs = {
        name: _read_and_validate_csv(spark, os.path.join(source_dir, name), target)
        for name, target in LOAD_TARGETS.items()
    }
    combined_df = union_all(
        df.selectExpr("*", f"'{name}' AS target") for name, df in validated_dfs.items()
    )
    accepted_dfs = {
        name: df.filter("rejection IS NULL").drop("rejection", RAW_RECORD)
        for name, df in validated_dfs.items()
    }
    store.commit(
        *[replace(f"imported_{name}", df) for name, df in accepted_dfs.items()],
        replace("rejected_rows", combined_df.filter("rejection IS NOT NULL")),
    )
    loaded_df = union_all(
        store.read(f"imported_{name}").withColumn("target", lit(name))
        for name in LOAD_TARGETS
    )
    return loaded_df.select("call_id", "target", *list(COLUMN_TYPES)[1:])


def _read_and_validate_csv(
    spark: SparkSession, path: str, target: LoadTarget
) -> DataFrame:
    df = read_csv(
        spark,
        path,
        ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in target.columns),
    )
    has_missing_value = " OR ".join(
        (
            f"coalesce({name}, '') = ''"
            if COLUMN_TYPES[name] == "STRING"
            else f"{name} IS NULL"
        )
        for name in target.columns
    )
    rejection_reason = f"""
        CASE WHEN {RAW_RECORD} IS NOT NULL THEN 'malformed'
             WHEN {has_missing_value} THEN 'missing_value'
             WHEN NOT ({target.check}) THEN 'out_of_range' END"""
    return df.withColumn("rejection", expr(rejection_reason))
