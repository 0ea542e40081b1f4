"""Tests for query plan properties that affect scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricelake.operators.ordering import add_row_numbers
from pricelake.queries import analytics, ingest, models, monitoring
from pricelake.storage.scratch import new_scratch_folder
from tests.builders import values


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def get_plan(query):
        query(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def configure(spark):
    modified_keys = []

    def set_conf(key, value):
        modified_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "query",
    [
        ingest.fetch_history,
        ingest.explode_history,
        ingest.flatten_fuel,
        monitoring.price_revisions,
        monitoring.payload_schema_drift,
        monitoring.layer_reconciliation,
    ],
)
def test_json_is_parsed_once_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("parseJson") + plan.count("from_json") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.fetch_today,
        analytics.city_state_premium,
        analytics.price_outliers,
        monitoring.tracked_city_freshness,
        models.feature_matrix,
        models.future_grid,
    ],
)
def test_joins_respect_broadcast_threshold(plan_of, configure, query):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    plan = plan_of(query)
    assert "Broadcast" not in plan
    assert "Cartesian" not in plan


def test_state_statistics_are_lazy_and_scan_prices_once(spark, plan_of):
    sc = spark.sparkContext
    sc.setJobGroup("planning", "only builds a plan")
    try:
        plan = plan_of(analytics.state_analytics)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("planning") == []
    assert plan.count("ReadSchema") == 1


def test_top_movers_push_down_date_filter_and_limit_ranks_before_shuffle(plan_of):
    plan = plan_of(analytics.top_price_movers)
    assert "GreaterThanOrEqual(applicable_on," in plan
    assert "city_name" not in plan
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize("query", [analytics.price_trends, analytics.top_price_movers])
def test_trends_aggregate_before_shuffle_and_sort(plan_of, query):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(query), re.MULTILINE)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Sort")
    )


def test_rows_are_numbered_across_many_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).select(
        (F.col("id") % 3 == 0).alias("hot"), F.hash("id").alias("tie")
    )
    numbered_df = add_row_numbers(df, ["hot", "tie"])
    assert len(numbered_df.inputFiles()) == 8
    assert values(numbered_df) == [
        (n, *row) for n, row in enumerate(values(df), start=1)
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=cluster_context, conf={}), "x")
