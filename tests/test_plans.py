"""Physical-plan checks: the non-model jobs stay JVM-side, push their
filters into the Parquet scan and read only the columns they need."""

import pytest

from panelcast.operators import cleaning
from panelcast.plans import store_views
from panelcast.sources.tables import read_table
from tests.jobs import find_job
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validity_filter_reaches_the_scan(spark, sf001):
    plan = physical_plan(find_job("national_daily_mean")(spark, sf001))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(region), GreaterThan(price,0.0), LessThan(price,Infinity)]" in plan


def test_projection_is_pruned(spark, sf001):
    plan = physical_plan(find_job("item_list")(spark, sf001))
    assert "ReadSchema: struct<region:string,item:string,price:double>" in plan


def test_fits_run_in_grouped_map(spark, sf001):
    plan = physical_plan(find_job("forecast_gbt_depthwise")(spark, sf001))
    assert "FlatMapGroupsInPandas" in plan


def test_the_order_of_the_table_needs_no_single_task(spark, sf001):
    plan = physical_plan(find_job("canonical_price_order")(spark, sf001))
    windows = [line for line in plan.splitlines() if "Exchange SinglePartition" in line]
    assert "Window" in plan and len(windows) <= 1  # the items' totals alone


def test_a_filled_series_takes_one_shuffle(spark, sf001):
    plan = physical_plan(find_job("regional_series_filled")(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate" not in plan


def test_the_steps_of_requests_are_not_broadcast(spark, sf001):
    plan = physical_plan(find_job("forecast_lookup")(spark, sf001))
    assert any("SortMergeJoin" in line and "step" in line for line in plan.splitlines())


def test_a_forecaster_reads_each_series_once(spark, sf001):
    plan = physical_plan(find_job("custom_forecaster_apply")(spark, sf001))
    assert plan.count("Union") == 1  # of the regional and the national series


@pytest.fixture()
def large_tables(spark, monkeypatch):
    """Plans as for tables that are too large to broadcast or for a few tasks to sort."""
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1_000)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def shuffles(df) -> list[str]:
    return [line for line in physical_plan(df).splitlines() if "Exchange hashpartitioning" in line]


def test_series_meet_their_driver_after_one_shuffle(spark, sf001, large_tables):
    found = shuffles(find_job("external_regressor_forecast")(spark, sf001))
    assert not any("ds#" in line or "h#" in line for line in found)


def days_of(df) -> set:
    return {r.ds for r in df.select("ds").distinct().collect()}


def test_forecasts_are_scored_on_prices_of_their_own_days(spark, sf001):
    forecasts = read_table(spark, sf001, "forecast_store")
    found = days_of(store_views.merged_actuals(spark, sf001, forecasts))
    assert found and found <= days_of(forecasts)


def test_outdated_series_follow_every_write_once(spark, sf001):
    plan = physical_plan(find_job("stale_series_by_upload")(spark, sf001))
    assert plan.count("Union") == 1  # of prices and uploads, for regional and national series alike
