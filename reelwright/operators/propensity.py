"""Click propensity model for dispatches, using logistic regression on features available at send time."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    exp,
    expr,
    floor,
    lit,
    to_date,
)

from reelwright.operators.attribution import RECIPIENT_KEY
from reelwright.operators.keyed import union_all
from reelwright.operators.marts import filter_recommendation_clicks
from reelwright.operators.ordering import running_agg_in_groups
from reelwright.operators.skew import skew_join
from reelwright.session import materialize

CLICK_WINDOW = timedelta(days=7)
# Smoothing prior: the pseudo-count of dispatches at the overall click rate added to each rule.
RULE_SHRINKAGE = 20
FEATURES = {
    "rule_lift": "coalesce(rule_lift, 0)",
    "age": "if(age BETWEEN 1 AND 110, age, 0)",
    "age_unknown": "if(age BETWEEN 1 AND 110, 0, 1)",
    "earlier_clicks": "log1p(earlier_clicks)",
    "earlier_views": "log1p(earlier_views)",
    "earlier_sends": "log1p(earlier_sends)",
}


@dataclass(frozen=True)
class PropensityModel:
    """Fitted ``intercept`` and feature weights, plus the log ratio of each rule's click rate to the overall rate."""

    weights: dict[str, float]
    rule_lifts: DataFrame

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the predicted click ``probability``."""
        terms = {"intercept": "1"} | FEATURES
        log_odds = sum(
            expr(terms[name]) * weight for name, weight in self.weights.items()
        )
        with_lifts = skew_join(examples, self.rule_lifts, "rule_code", "left")
        return with_lifts.withColumn("probability", 1 / (1 + exp(-log_odds)))


def label_dispatches(
    dispatch_log: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Label dispatches as ``clicked`` within the click window, excluding those whose window the events do not fully cover."""
    min_event_time = events.agg(F.min("server_time")).scalar()
    eligible = dispatch_log.filter(
        col("sent_at").between(min_event_time, as_of - CLICK_WINDOW)
    )
    timeline = union_all(
        [
            eligible.selectExpr(*RECIPIENT_KEY, "sent_at AS time", "dispatch_id"),
            filter_recommendation_clicks(events).selectExpr(
                *RECIPIENT_KEY, "server_time AS time", "server_time AS click_time"
            ),
        ]
    )
    latest_first = [desc("time"), asc_nulls_first("dispatch_id")]
    clicked = coalesce(col("next_click") <= col("time") + CLICK_WINDOW, lit(False))
    return (
        running_agg_in_groups(
            timeline, RECIPIENT_KEY, latest_first, "min", "click_time", "next_click"
        )
        .filter("dispatch_id IS NOT NULL")
        .select(
            "dispatch_id",
            *RECIPIENT_KEY,
            col("time").alias("sent_at"),
            clicked.alias("clicked"),
        )
    )


def add_history_features(
    dispatches: DataFrame,
    dispatch_log: DataFrame,
    events: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Add the user's age and their click, view and dispatch counts over the days before ``sent_at``.

    Activity is pre-aggregated by day, so the running sums process one row per user and day.
    """
    activity = union_all(
        [
            events.selectExpr(
                "user_id",
                "to_date(server_time) AS day",
                "int(event_type = 'recommendation' AND action = 'clicked') AS clicks",
                "int(event_type = 'view') AS views",
            ),
            dispatch_log.selectExpr("user_id", "to_date(sent_at) AS day", "1 AS sends"),
            dispatches.selectExpr(
                "user_id", "to_date(sent_at) AS day", "1 AS examples"
            ),
        ]
    )
    metrics = ["clicks", "views", "sends"]
    daily_sums = [
        expr(f"coalesce(sum({metric}), 0) AS {metric}")
        for metric in (*metrics, "examples")
    ]
    prior_sums = [
        f"sum({metric}) OVER (PARTITION BY user_id ORDER BY day) - {metric} AS earlier_{metric}"
        for metric in metrics
    ]
    daily = (
        activity.groupBy("user_id", "day")
        .agg(*daily_sums)
        .selectExpr("user_id", "day", "examples", *prior_sums)
    )
    history = daily.filter("examples > 0").drop("examples")
    with_day = dispatches.withColumn("day", to_date("sent_at"))
    return skew_join(with_day, history, ["user_id", "day"]).join(
        accounts.select("user_id", "age"), "user_id", "left"
    )


def train(examples: DataFrame) -> PropensityModel:
    """Fit the model. If either class is missing, fall back to an intercept-only model of the smoothed click rate."""
    total, clicks = examples.selectExpr("count(*)", "count_if(clicked)").first()
    base_rate = (clicks + 1) / (total + 2)
    lift_sql = f"ln((count_if(clicked) / {base_rate}D + {RULE_SHRINKAGE}) / (count(*) + {RULE_SHRINKAGE})) AS rule_lift"
    rule_lifts = materialize(examples.groupBy("rule_code").agg(expr(lift_sql)))
    if clicks in (0, total):
        return PropensityModel(
            {"intercept": math.log(base_rate / (1 - base_rate))}, rule_lifts
        )
    features = array_to_vector(expr(f"array({', '.join(FEATURES.values())})")).alias(
        "features"
    )
    train_df = skew_join(examples, rule_lifts, "rule_code").select(
        features, col("clicked").cast("double").alias("label")
    )
    lr_model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(
        materialize(train_df)
    )
    weights = dict(zip(FEATURES, lr_model.coefficients.toArray().tolist(), strict=True))
    return PropensityModel({"intercept": lr_model.intercept} | weights, rule_lifts)


def quality(predictions: DataFrame, num_bins: int = 10_000) -> DataFrame:
    """Compute ROC AUC for the model and for a rule click rate baseline, grouping scores into ``num_bins`` bins."""
    scores = predictions.selectExpr(
        "clicked",
        "stack(2, 'model', probability, 'rule_rate', 1 / (1 + exp(-coalesce(rule_lift, 0)))) AS (predictor, score)",
    )
    return (
        scores.groupBy("predictor", floor(col("score") * num_bins).alias("level"))
        .agg(
            expr("double(count_if(clicked)) AS hits"),
            expr("double(count_if(NOT clicked)) AS misses"),
        )
        .selectExpr(
            "*",
            "sum(misses) OVER (PARTITION BY predictor ORDER BY level) - misses / 2 AS outranked",
        )
        .groupBy("predictor")
        .agg(
            expr("bigint(sum(hits + misses)) AS examples"),
            expr(
                "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) AS area_under_roc"
            ),
        )
    )
