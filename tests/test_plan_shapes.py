"""Tests for physical plan properties that jobs need in order to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rand, spark_partition_id

from shelfcast.operators import joins, order_status
from shelfcast.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from shelfcast.queries import evaluation, features, inventory, models, sales
from tests.support import physical_plan, rows_of, written_plans

ROWS = 300_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_join(spark, setting):
    """Return skewed facts (a third share one key) and a lookup, with auto-broadcast disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "32")
    ids = spark.range(ROWS, numPartitions=32)
    lookup = ids.selectExpr("id AS order_id").groupBy("order_id").count()
    return ids.selectExpr("if(id % 3 = 0, 0, id) AS order_id"), lookup


def test_aqe_splits_skewed_partition_in_lookup_join(hot_join, setting, plan_of):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    facts, lookup = hot_join
    padded_facts = facts.withColumn("payload", rand(0))
    totals = lookup_join(padded_facts, lookup, ["order_id"]).agg(
        F.sum("count"), F.sum("payload")
    )
    assert totals.collect()[0][0] == ROWS
    assert "skew=true" in plan_of(totals)


def test_salting_balances_hot_key_without_aqe(hot_join, setting):
    setting("spark.sql.adaptive.enabled", "false")
    joined = salted_lookup_join(*hot_join, "order_id", "inner")
    row_counts = [
        n for _, n in joined.groupBy(spark_partition_id()).sum("count").collect()
    ]
    assert sum(row_counts) == ROWS
    assert max(row_counts) < ROWS / 10


@pytest.mark.parametrize(
    "report", [order_status.daily_accepted_qty, order_status.reconcile_statuses]
)
def test_status_join_partitions_scale_with_line_count(
    spark, setting, monkeypatch, plan_of, report
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = spark.range(3000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id DIV 2 END AS order_id",
        "timestamp_ntz'2022-01-01 10:00:00' AS timestamp",
        "id % 7 AS sku_id",
        "1D AS price",
        "id % 4 AS qty",
    )
    statuses = spark.range(1500).selectExpr(
        "id % 1000 AS order_id", "int(id % 8) AS status_id"
    )
    expected = rows_of(report(lines, statuses))
    monkeypatch.setattr(joins, "FACTS_PER_TASK", 20)
    df = report(lines, statuses)
    assert (
        re.findall(r"Exchange hashpartitioning\(.*salt.*, (\d+)\)", plan_of(df))
        == ["150"] * 2
    )
    assert rows_of(df) == expected


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark, setting):
    counts = spark.range(3000).selectExpr(
        "id AS order_id", "if(id < 1500, 10000, 3) AS count"
    )
    setting("spark.sql.shuffle.partitions", "20000")
    assert find_hot_keys(counts, "order_id").count() == 1500


@pytest.mark.parametrize(
    ("report", "scans"),
    [(sales.daily_sales_by_status, 2), (sales.daily_sales_dense, 1)],
)
def test_variant_grids_scan_order_lines_at_most_twice(spark, data_dir, report, scans):
    with written_plans() as plans:
        plans.append(physical_plan(report(spark, data_dir)))
    assert len(re.findall(r"Location: .*order_lines\.parquet", "".join(plans))) == scans


@pytest.mark.parametrize(
    "report",
    [
        models.training_job,
        models.revenue_forecast_job,
        models.market_quantile_models,
        features.market_features,
        inventory.stockout_corrected_demand,
    ],
)
def test_gap_filled_days_are_never_shuffled(spark, data_dir, report):
    with written_plans() as plans:
        plans.append(physical_plan(report(spark, data_dir)))
    gap_fill_nodes = [
        (plan, node_id)
        for plan in plans
        for node_id in re.findall(
            r"\((\d+)\) Generate\n.*\nArguments: .*\[offset#\d+\]", plan
        )
    ]
    assert gap_fill_nodes
    for plan, node_id in gap_fill_nodes:
        assert "Exchange" not in get_ancestor_operators(plan, f"Generate ({node_id})")


@pytest.mark.parametrize(
    "report",
    [
        models.fit_quantile_models,
        models.revenue_forecast_job,
        models.holdout_evaluation,
        models.daily_replenishment_job,
        models.model_quality_gate,
        models.refit_models,
        models.training_job,
    ],
)
def test_gap_filled_days_are_not_sorted_before_fitting(spark, data_dir, report):
    with written_plans() as plans:
        plans.append(physical_plan(report(spark, data_dir)))
    fit_plans = [plan for plan in plans if "InArrow" in plan]
    assert fit_plans
    for plan in fit_plans:
        upstream_operators = re.search(
            r"InArrow(.*?)(Generate|Window)", plan, re.DOTALL
        )[1]
        assert not re.search("Sort|Exchange", upstream_operators)


def test_market_join_partitions_scale_with_sku_count(spark, data_dir, monkeypatch):
    expected = sorted(models.market_quantile_models(spark, data_dir).collect())
    sku_count = (
        models.load_sales_for_models(spark, data_dir)
        .select("sku_id")
        .distinct()
        .count()
    )
    monkeypatch.setattr(models, "PRODUCTS_PER_TASK", 1)
    df = models.market_quantile_models(spark, data_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(sku_id#\w+, (\d+)\)", physical_plan(df)
    )
    assert (
        partition_counts
        == [str(max(sku_count, spark.sparkContext.defaultParallelism))] * 3
    )
    assert sku_count > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(df.collect()) == expected


def get_ancestor_operators(plan, node):
    """Return the operator names from a node of a formatted plan up to the root."""
    names, depth = [], len(plan)
    for line in reversed(plan[: plan.index(node) + len(node)].splitlines()):
        match = re.search(r"\w+", line)
        if match and match.start() < depth:
            names, depth = [*names, match[0]], match.start()
    return names


def test_model_fitting_shuffles_only_aggregated_rows(spark, data_dir, capsys):
    models.fit_quantile_models(spark, data_dir).explain("formatted")
    operator_tree = capsys.readouterr().out.partition("\n\n")[0]
    after_gap_filling, _, before_gap_filling = operator_tree.rpartition("Generate")
    assert "Exchange" not in after_gap_filling
    assert before_gap_filling.count("Exchange") == 2
    assert "Aggregate" in before_gap_filling.rpartition("Exchange")[2]


def test_scoring_uses_no_python_udfs_or_broadcasts(spark, data_dir, plan_of):
    plan = plan_of(models.predict_quantiles(spark, data_dir))
    assert not re.search("Python|Arrow|Pandas|Broadcast", plan)


def test_forward_targets_prune_sku_and_price_columns(spark, data_dir, plan_of):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(features.forward_targets(spark, data_dir))
    )
    assert schemas
    assert not any("sku:" in schema or "price:" in schema for schema in schemas)


def test_ranking_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(evaluation.worst_forecast_skus(spark, data_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "report",
    [features.training_set, models.fit_quantile_models, models.predict_quantiles],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, data_dir, setting, capsys, report
):
    setting("spark.sql.adaptive.enabled", "false")
    report(spark, data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
