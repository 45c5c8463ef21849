"""Jobs that train models on user behaviour. Each stores its model and its evaluation metrics on held-out data.

Training reads the store's current tables, which include loaded events and exclude purged users.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators import community, dimensions, propensity, rating_model, tastes
from reelwright.operators.propensity import CLICK_WINDOW
from reelwright.operators.skew import materialize_with_size
from reelwright.session import create_small_df, materialize
from reelwright.sources.kept_tables import read_current_tables
from reelwright.sources.store import Store, replace


def taste_segments(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    count: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster viewers by the genres they watch, and store each segment's centroid."""
    store = Store(spark, target_dir)
    profiles, genre_ids = tastes.build_genre_profiles(
        *read_current_tables(store, source_dir, "user_events", "film_links")
    )
    segments, centroids = tastes.cluster_profiles(profiles, count, seed)
    genre_shares = [
        {"segment_no": segment_no, "genre_id": genre_id, "share": share}
        for segment_no, centroid in enumerate(centroids)
        for genre_id, share in zip(genre_ids, centroid, strict=True)
    ]
    centroids_df = create_small_df(
        spark, genre_shares, "segment_no INT, genre_id STRING, share DOUBLE"
    )
    store.save("taste_centres", centroids_df)
    return segments.select("user_id", "genre_views", "segment_no", "distance")


def rating_prediction(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = 7,
) -> DataFrame:
    """Train on older ratings and predict the ratings from the last ``held_out_days`` days."""
    store = Store(spark, target_dir)
    calls, films = read_current_tables(store, source_dir, "community_calls", "films")
    ratings = materialize(community.latest_scores(calls))
    films = materialize_with_size(films.select("film_id", "rating")).join_side
    is_held_out = col("updated_at") > as_of - timedelta(days=held_out_days)
    model = rating_model.train(ratings.filter(~is_held_out), films)
    predictions = materialize(model.predict(ratings.filter(is_held_out), films))
    store.commit(
        *[
            replace(f"rating_model_{component}", df)
            for component, df in vars(model).items()
        ],
        replace("rating_model_errors", rating_model.errors(predictions)),
    )
    return predictions.select("user_id", "film_id", "score", "predicted_score")


def click_propensity(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    held_out_days: int = 14,
) -> DataFrame:
    """Train a click propensity model and score the latest dispatches whose outcome is known.

    To prevent leakage, the training set ends one click window before the held-out period starts,
    so no training label depends on events that occurred after a held-out dispatch was sent.
    """
    store = Store(spark, target_dir)
    history, rules, events, accounts = read_current_tables(
        store, source_dir, "dispatch_history", "alert_rules", "user_events", "accounts"
    )
    dispatches = dimensions.dispatch_log(history, rules)
    labelled = materialize(propensity.label_dispatches(dispatches, events, as_of))
    examples = materialize(
        propensity.add_history_features(labelled, dispatches, events, accounts)
    )
    held_out_after = as_of - CLICK_WINDOW - timedelta(days=held_out_days)
    model = propensity.train(
        examples.filter(col("sent_at") <= held_out_after - CLICK_WINDOW)
    )
    predictions = model.predict(examples.filter(col("sent_at") > held_out_after))
    weights = [
        {"feature": name, "weight": weight} for name, weight in model.weights.items()
    ]
    store.commit(
        replace(
            "propensity_weights",
            create_small_df(spark, weights, "feature STRING, weight DOUBLE"),
        ),
        replace("propensity_rule_lifts", model.rule_lifts),
        replace("propensity_quality", propensity.quality(predictions)),
    )
    return predictions.select(
        "dispatch_id", "rule_code", "user_id", "clicked", "probability"
    )
