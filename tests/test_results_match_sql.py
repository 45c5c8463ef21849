"""Check that every job with a reference SQL file matches its results and uses a scalable physical plan."""

import pytest

from reelwright.jobs import discover_jobs, build_result_sql, load_sql_files
from reelwright.operators.skew import MAX_GROUP_ROWS_SETTING
from reelwright.plans.warehouse import TABLE_SPECS, TableSpec
from tests.comparison import assert_same_rows, collect_dicts, query_rows
from tests.plans import get_physical_plan, find_unwanted_operators

JOBS = discover_jobs()


@pytest.mark.parametrize("name", sorted(JOBS.keys() & load_sql_files().keys()))
def test_job_matches_reference_sql(spark, source_dir, written_plans, name):
    result_df = JOBS[name](spark, source_dir)
    assert_same_rows(
        collect_dicts(result_df), query_rows(source_dir, build_result_sql(name))
    )
    assert find_unwanted_operators([get_physical_plan(result_df), *written_plans]) == []


def test_detects_cross_join_in_materialized_table_plan(
    spark, make_source, written_plans, monkeypatch
):
    cross_join_spec = TableSpec(
        lambda df: df.select("user_id").crossJoin(df.select("age")), ("accounts",)
    )
    monkeypatch.setitem(TABLE_SPECS, "dim_users", cross_join_spec)
    JOBS["dim_users"](spark, make_source(accounts=[{}]))
    assert find_unwanted_operators(written_plans)


@pytest.mark.parametrize(
    "name",
    [
        "audience_winback",
        "bookmarks_merge",
        "dispatch_cap_audit",
        "film_search_ranked",
        "genre_browse",
    ],
)
def test_job_matches_reference_sql_with_skew_handling_and_no_auto_broadcast(
    spark, source_dir, settings, name
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_GROUP_ROWS_SETTING: "2"}
    )
    assert_same_rows(
        collect_dicts(JOBS[name](spark, source_dir)),
        query_rows(source_dir, build_result_sql(name)),
    )
