"""Dashboard jobs. When given a store, a chart reads its marts as of their last refresh; otherwise it computes them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, lit

from reelwright.clock import DEFAULT_AS_OF
from reelwright.operators import charts, marts
from reelwright.operators.keyed import union_all
from reelwright.operators.statistics import row_counts
from reelwright.plans.warehouse import Warehouse
from reelwright.sources.event_tables import (
    build_event_writes,
    parse_and_deduplicate_records,
)
from reelwright.sources.kept_tables import current_table
from reelwright.sources.schemas import SCHEMAS
from reelwright.sources.store import Store
from reelwright.sources.tables import read_table_for_parsing

CONVERSION = "mart_rule_conversion"
HOURS = "mart_film_watch_hourly"
SEGMENTS = "mart_segment_film_activity"


def rule_funnel_stages(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the two funnel stages, sent and clicked, for every rule."""
    return charts.funnel_stages(
        Warehouse(Store(spark, target_dir), source_dir, DEFAULT_AS_OF).read(CONVERSION)
    )


def hourly_activity_line(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Return the view and viewer counts per hour."""
    store = Store(spark, target_dir)
    if store.has(HOURS):
        return charts.hourly_activity(store.read(HOURS), as_of, days)
    recent_views = marts.filter_recent_views(
        current_table(store, source_dir, "user_events"), as_of, days
    )
    return charts.hourly_activity(marts.film_watch_hourly(recent_views), as_of, days)


def top_segments_today(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    count: int = 10,
) -> DataFrame:
    """Return the audience segments with the most viewers today."""
    return charts.top_segments(
        Warehouse(Store(spark, target_dir), source_dir, as_of).read(SEGMENTS),
        as_of,
        count,
    )


def weekend_weekday_split(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 60,
) -> DataFrame:
    """Return the split of recent views between weekends and weekdays."""
    return charts.views_by_day_type(
        current_table(Store(spark, target_dir), source_dir, "user_events"), as_of, days
    )


def recommendation_responders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count the users who have ever clicked a recommendation."""
    return charts.responders(
        current_table(Store(spark, target_dir), source_dir, "user_events")
    )


def dashboard_points(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the data points of all four charts as (chart, label, series, value), without refreshing any mart."""
    job_args = spark, source_dir, target_dir
    hourly_df = hourly_activity_line(*job_args, as_of)
    labelled_hourly_df = hourly_df.withColumn(
        "bucket_hour", date_format("bucket_hour", "yyyy-MM-dd HH:mm")
    )
    points_by_chart = {
        "rule_funnel_stages": rule_funnel_stages(*job_args),
        "hourly_activity_line": labelled_hourly_df.unpivot(
            "bucket_hour", None, "series", "value"
        ),
        "top_segments_today": top_segments_today(*job_args, as_of).selectExpr(
            "segment", "'viewers'", "viewers"
        ),
        "weekend_weekday_split": weekend_weekday_split(*job_args, as_of).selectExpr(
            "day_type", "'views'", "views"
        ),
    }
    return union_all(
        df.toDF("label", "series", "value").select(lit(chart).alias("chart"), "*")
        for chart, df in points_by_chart.items()
    )


def event_to_dashboard(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the dashboard before and after ingesting the pending topic records, and return both sets of data points."""
    store = Store(spark, target_dir)

    def refresh_dashboard(refresh_no: int) -> DataFrame:
        Warehouse(store, source_dir, as_of).refresh([CONVERSION, HOURS, SEGMENTS])
        points = dashboard_points(spark, source_dir, store.folder.root, as_of)
        return points.select(lit(refresh_no).alias("refresh_no"), "*")

    points_before = refresh_dashboard(1)
    store.commit(
        *build_event_writes(
            store,
            *parse_and_deduplicate_records(
                read_table_for_parsing(spark, source_dir, "topic_records")
            ),
            lit(as_of)
        )
    )
    return points_before.union(refresh_dashboard(2))


def table_counts(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count the rows of every source table, including any changes committed to the store, to verify a load."""
    store = Store(spark, target_dir)
    return row_counts(
        {name: current_table(store, source_dir, name) for name in SCHEMAS}
    )
