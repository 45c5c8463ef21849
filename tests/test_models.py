"""Tests for the ML models, including evaluation on held-out data."""

from collections import defaultdict

import numpy as np
import pytest

from reelwright.jobs import build_result_sql
from reelwright.operators import dimensions, propensity, tastes
from reelwright.plans.models import click_propensity, rating_prediction, taste_segments
from reelwright.sources.store import Store
from tests.builders import ago, genre
from tests.comparison import assert_same_rows, collect_dicts, query_rows, values


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2


def test_taste_segments_converge(spark, source_dir, target_dir):
    view_counts = defaultdict(dict)
    sql = """SELECT user_id, target_id, count(*) AS views FROM user_events JOIN film_links USING (film_id)
             WHERE event_type = 'view' AND link_role = 'genre' GROUP BY ALL"""
    for row in query_rows(source_dir, sql):
        view_counts[row["user_id"]][row["target_id"]] = row["views"]
    actual = collect_dicts(taste_segments(spark, source_dir, target_dir))
    totals = {
        user_id: sum(by_genre.values()) for user_id, by_genre in view_counts.items()
    }
    assert {row["user_id"]: row["genre_views"] for row in actual} == totals

    genre_ids = sorted(
        {genre_id for by_genre in view_counts.values() for genre_id in by_genre}
    )
    views = np.array(
        [
            [view_counts[row["user_id"]].get(genre_id, 0) for genre_id in genre_ids]
            for row in actual
        ]
    )
    profiles = views / views.sum(axis=1, keepdims=True)
    segments = np.array([row["segment_no"] for row in actual])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment_no].mean(axis=0) for segment_no in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), segments]
    assert [row["distance"] for row in actual] == pytest.approx(assigned_distances)
    assert (assigned_distances - distances.min(axis=1)).max() < 0.001
    assert Store(spark, target_dir).read("taste_centres").groupBy().sum(
        "share"
    ).first()[0] == pytest.approx(6)


@pytest.mark.parametrize(
    ("films", "segments"), [("", 0), ("aab", 2), ("aaaabcdefg", 6)]
)
def test_segment_count_is_limited_by_distinct_profiles(table, films, segments):
    events_df = table(
        "user_events",
        [{"user_id": f"u{i}", "film_id": film} for i, film in enumerate(films)],
    )
    profiles, _ = tastes.build_genre_profiles(
        events_df, table("film_links", [genre(film, film) for film in set(films)])
    )
    assignments_df, centroids = tastes.cluster_profiles(profiles)
    assert assignments_df.count() == len(films)
    assert (
        set(values(assignments_df, "segment_no"))
        == set(range(segments))
        == set(range(len(centroids)))
    )


def test_rating_prediction_beats_mean_baseline(spark, source_dir, target_dir):
    ratings = query_rows(source_dir, build_result_sql("ratings_merge"))
    train_scores = [row["score"] for row in ratings if row["updated_at"] <= ago(days=7)]
    result_rows = collect_dicts(rating_prediction(spark, source_dir, target_dir))
    assert len(result_rows) == len(ratings) - len(train_scores)
    scores, predicted = (
        np.array([row[column] for row in result_rows])
        for column in ("score", "predicted_score")
    )
    rmse, baseline_rmse = (
        np.sqrt(np.mean((scores - y_pred) ** 2))
        for y_pred in (predicted, np.mean(train_scores))
    )
    assert 0 <= predicted.min() and predicted.max() <= 10
    assert rmse <= 0.9 * baseline_rmse
    metrics = Store(spark, target_dir).read("rating_model_errors").first()
    assert (metrics.model_rmse, metrics.baseline_rmse) == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_held_out_scores_do_not_leak_into_predictions(spark, make_source):
    def predict(held_out_score: int) -> list[dict]:
        calls = [
            {"kind": "rate", "film_id": f"f{n % 2}", "user_id": f"u{n}", "score": n}
            for n in range(6)
        ]
        held_out_call = {
            "kind": "rate",
            "score": held_out_score,
            "called_at": ago(days=1),
        }
        calls += [
            held_out_call | {"film_id": "f1"},
            held_out_call | {"film_id": "unknown", "user_id": "new"},
        ]
        source = make_source(community_calls=calls, films=[{"rating": 2.0}, {}])
        return collect_dicts(rating_prediction(spark, source).drop("score").dropna())

    assert len(low_score_predictions := predict(0)) == 2
    assert_same_rows(predict(10), low_score_predictions)


def test_click_propensity_auc_is_near_or_above_rule_click_rate_baseline(
    spark, source_dir, target_dir
):
    examples = query_rows(
        source_dir,
        """SELECT dispatch_id, rule_code, sent_at, EXISTS (
               FROM user_events e
               WHERE e.user_id = h.user_id AND e.rule_code = r.rule_code AND event_type = 'recommendation'
                 AND action = 'clicked' AND server_time BETWEEN sent_at AND sent_at + INTERVAL 7 DAY) AS clicked
           FROM dispatch_history h JOIN alert_rules r USING (rule_id)
           WHERE sent_at BETWEEN (SELECT min(server_time) FROM user_events) AND TIMESTAMPTZ '2025-03-07 18:00:00+00'
           ORDER BY dispatch_id""",
    )
    held_out = [row for row in examples if row["sent_at"] > ago(days=21)]
    actual = values(
        click_propensity(spark, source_dir, target_dir),
        "dispatch_id",
        "clicked",
        "probability",
    )
    assert [row[:2] for row in actual] == [
        (row["dispatch_id"], row["clicked"]) for row in held_out
    ]

    labels = defaultdict(list)
    for row in examples:
        if row["sent_at"] <= ago(days=28):
            labels[row["rule_code"]].append(row["clicked"])
            labels[None].append(row["clicked"])
    _, clicked, probabilities = zip(*actual, strict=True)
    baseline_auc = area_under_roc(
        [np.mean(labels.get(row["rule_code"], labels[None])) for row in held_out],
        clicked,
    )
    assert 0 < min(probabilities) and max(probabilities) < 1
    assert area_under_roc(probabilities, clicked) >= baseline_auc - 0.02
    reported_auc = dict(
        values(
            Store(spark, target_dir).read("propensity_quality"),
            "predictor",
            "area_under_roc",
        )
    )
    assert reported_auc["model"] == pytest.approx(
        area_under_roc(probabilities, clicked), abs=0.005
    )


def test_history_features_are_point_in_time_correct(table):
    history_df = table(
        "dispatch_history", [{"sent_at": ago(days=days)} for days in (20, 10)]
    )
    dispatches_df = dimensions.dispatch_log(history_df, table("alert_rules", [{}]))
    click = {"event_type": "recommendation", "action": "clicked"}
    events_df = table(
        "user_events",
        [click | {"server_time": ago(days=days, hours=-1)} for days in (20, 10)],
    )
    features_df = propensity.add_history_features(
        dispatches_df, dispatches_df, events_df, table("accounts", [])
    )
    assert values(features_df, "dispatch_id", "earlier_clicks", "earlier_sends") == [
        (0, 0, 0),
        (1, 1, 1),
    ]
