"""Predict a user's score for a film.

A score is modelled as a linear function of the film's catalogue rating, plus a film bias and a user
bias. The biases are stored as tables and shrunk towards zero when there are few scores, so the model
scales with the data and an unseen film or user has zero bias.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from reelwright.operators.community import HIGHEST_SCORE, LOWEST_SCORE
from reelwright.session import materialize

# Regularization: the pseudo-count of zero-residual scores added to each film and each user.
FILM_SHRINKAGE, USER_SHRINKAGE = 5, 2


@dataclass(frozen=True)
class RatingModel:
    """A linear baseline with film and user biases. ``line`` has one row: mean_score, mean_rating and slope."""

    line: DataFrame
    film_effects: DataFrame
    user_effects: DataFrame

    def predict(self, pairs: DataFrame, films: DataFrame) -> DataFrame:
        """Add ``predicted_score`` and the ``mean_score`` baseline to each (user_id, film_id) pair."""
        score_sql = "expected + coalesce(film_effect, 0) + coalesce(user_effect, 0)"
        return (
            _add_linear_baseline(pairs, films, self.line)
            .join(self.film_effects, "film_id", "left")
            .join(self.user_effects, "user_id", "left")
            .selectExpr(
                *pairs.columns,
                f"least(greatest({score_sql}, {LOWEST_SCORE}), {HIGHEST_SCORE}) AS predicted_score",
                "mean_score",
            )
        )


def train(ratings: DataFrame, films: DataFrame) -> RatingModel:
    """Fit the linear baseline, then film biases on its residuals, then user biases on the remaining residuals."""
    linear_fit = materialize(
        ratings.join(films.select("film_id", "rating"), "film_id", "left").selectExpr(
            f"coalesce(avg(score), {(LOWEST_SCORE + HIGHEST_SCORE) / 2}D) AS mean_score",
            "avg(rating) AS mean_rating",
            "regr_slope(score, rating) AS slope",
        )
    )
    residuals = _add_linear_baseline(ratings, films, linear_fit).selectExpr(
        "user_id", "film_id", "score - expected AS miss"
    )
    film_effects = materialize(
        residuals.groupBy("film_id").agg(
            expr(f"sum(miss) / (count(*) + {FILM_SHRINKAGE}) AS film_effect")
        )
    )
    user_effects = materialize(
        residuals.join(film_effects, "film_id")
        .groupBy("user_id")
        .agg(
            expr(
                f"sum(miss - film_effect) / (count(*) + {USER_SHRINKAGE}) AS user_effect"
            )
        )
    )
    return RatingModel(linear_fit, film_effects, user_effects)


def errors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that always predicts the mean score."""
    return predictions.selectExpr(
        "count(*) AS ratings",
        "sqrt(avg(pow(score - predicted_score, 2))) AS model_rmse",
        "sqrt(avg(pow(score - mean_score, 2))) AS baseline_rmse",
    )


def _add_linear_baseline(
    pairs: DataFrame, films: DataFrame, linear_fit: DataFrame
) -> DataFrame:
    return (
        pairs.join(films.select("film_id", "rating"), "film_id", "left")
        .withColumn("line", linear_fit.select(struct("*")).scalar())
        .selectExpr(
            *pairs.columns,
            "line.mean_score",
            "line.mean_score + coalesce(nanvl(line.slope * (rating - line.mean_rating), 0), 0) AS expected",
        )
    )
