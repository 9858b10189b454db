"""Verify that executed query plans scale to large and skewed datasets."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import new_session_with_config, values
from tillwatch import Dataset, Lake, sizing
from tillwatch.operators.activity import (
    find_high_velocity_windows,
    aggregate_card_slots,
)
from tillwatch.operators.hot_keys import split_hot_keys
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.merchants import latest_merchants
from tillwatch.operators.scoring import add_velocity
from tillwatch.operators.silver import build_silver, build_silver_bulk
from tillwatch.plans import inputs, merchants, quality, reports
from tillwatch.session import truncate_lineage
from tillwatch.streaming.ingestion import scoring_tables
from tillwatch.streaming.runner import await_streams, start_stream


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture(scope="module")
def scaled_down(spark):
    """Create a session with low size thresholds to simulate cluster-scale data."""
    return new_session_with_config(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    )


@pytest.fixture(scope="module")
def skewed(scaled_down, large_data):
    """Return transactions in 30 files, with a third sharing one card, batch and merchant."""
    history_df = Dataset(scaled_down, large_data).transactions()
    is_hot = F.pmod(F.xxhash64("transaction_id"), 3) == 0
    hot_keys = {"cc_num": "hot card", "merchant": "hot merchant", "batch_id": 7}
    skewed_cols = {
        name: F.when(is_hot, value).otherwise(F.col(name))
        for name, value in hot_keys.items()
    }
    return truncate_lineage(history_df.withColumns(skewed_cols).repartition(30))


def largest_task_share(df):
    """Return the fraction of rows in the largest output partition, evaluating all columns."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_hot_card_is_distributed_across_tasks(skewed):
    assert largest_task_share(add_velocity(skewed)) < 0.05


def test_hot_merchant_is_distributed_across_tasks(scaled_down, skewed, large_data):
    updates_df = Dataset(scaled_down, large_data).merchant_updates()
    assert largest_task_share(build_silver_bulk(skewed, updates_df)) < 0.1


def test_hot_keys_are_distributed_within_micro_batch(scaled_down, skewed):
    task_shares = []
    input_dir = skewed.inputFiles()[0].rsplit("/", 1)[0]
    source_df = scaled_down.readStream.schema(skewed.schema).parquet(input_dir)

    def process_batch(batch):
        task_shares.append(largest_task_share(add_velocity(batch.rows)))

    await_streams(start_stream(Lake(scaled_down), "skewed", source_df, process_batch))
    assert task_shares == [pytest.approx(0, abs=0.05)]


def test_micro_batch_filters_merchant_feed_before_shuffle(spark, usual_data, plan_of):
    dataset = Dataset(spark, usual_data)
    txns_df = dataset.transactions().filter("batch_id = 900")
    with scoring_tables(txns_df, dataset.merchant_updates()) as (merchants_df, _):
        assert re.search(
            r"partial_max.*BroadcastHashJoin .* LeftSemi",
            plan_of(merchants_df),
            re.DOTALL,
        )


def test_skew_join_applies_between_aggregations_on_join_key(skewed, plan_of):
    joined_df = join_lookup(skewed, skewed.groupBy("merchant").count(), ["merchant"])
    assert "skew=true" in plan_of(
        joined_df.groupBy("merchant", "count").agg(F.max("transaction_id"))
    )


def test_skew_join_applies_to_both_lookups_with_reused_exchange(skewed, plan_of):
    def join_aggregate(agg_expr):
        return join_lookup(
            skewed, skewed.groupBy("merchant").agg(agg_expr), ["merchant"]
        )

    plan = plan_of(join_aggregate(F.min("amt")).union(join_aggregate(F.max("amt"))))
    assert "ReusedExchange" in plan
    assert plan.count("skew=true") == 2


def test_sliding_windows_use_single_sort_and_no_aggregation(skewed, plan_of):
    slots_df = truncate_lineage(aggregate_card_slots(skewed))
    plan = plan_of(find_high_velocity_windows(slots_df, slots_df, 3))
    plan_nodes = re.findall(r"\b(\w*Aggregate|Generate|Window|Sort|Exchange)\b", plan)
    assert plan_nodes == ["Generate", "Window", "Sort", "Exchange"]


def make_strategy_tagger(strategy):
    return lambda df: df.select(F.lit(strategy).alias("way"), "cc_num")


def test_hot_key_detection_uses_absolute_row_count(spark):
    card_col = F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id") % 997)
    df = spark.range(3_000_000).withColumn("cc_num", card_col)
    tagged_df = split_hot_keys(
        df, "cc_num", make_strategy_tagger("short"), make_strategy_tagger("long")
    )
    assert values(tagged_df.filter("way = 'long'").groupBy("cc_num").count()) == [
        (-1, 30_000)
    ]


def test_only_hot_keys_use_skew_strategy(skewed):
    tagged_df = split_hot_keys(
        skewed, "cc_num", make_strategy_tagger("short"), make_strategy_tagger("long")
    )
    assert tagged_df.count() == skewed.count()
    assert values(
        tagged_df.filter("way = 'long' OR cc_num = 'hot card'").distinct()
    ) == [("long", "hot card")]


def test_silver_avoids_shuffles_only_when_lookups_fit_broadcast(
    spark, usual_data, plan_of
):
    def get_silver_plan(broadcast_bytes):
        settings = {sizing.BROADCAST_BYTES.setting: str(broadcast_bytes)}
        return plan_of(
            inputs.load_silver(new_session_with_config(spark, settings), usual_data)
        )

    assert "hashpartitioning" not in get_silver_plan(sizing.MIB)
    assert "Broadcast" not in get_silver_plan(100)


def test_broadcast_is_limited_by_bytes_not_rows(spark):
    df = new_session_with_config(spark, {sizing.BROADCAST_BYTES.setting: "1000"}).range(
        3
    )
    assert sizing.fits_broadcast(df.withColumn("name", F.lit("x" * 100)))
    assert not sizing.fits_broadcast(df.withColumn("name", F.struct(F.lit("x" * 400))))


def test_broadcast_limit_applies_to_uncompressed_size(spark, plan_of):
    df = new_session_with_config(
        spark, {sizing.BROADCAST_BYTES.setting: "100000"}
    ).range(20_000)
    lookup_df = df.filter("id < 100").withColumn("name", F.repeat(F.lit("x"), 2_000))
    assert sizing.max_input_bytes(truncate_lineage(lookup_df)) < 100_000
    for prepared_df in (
        sizing.measured(lookup_df),
        sizing.broadcast_if_small(truncate_lineage(lookup_df)),
    ):
        assert "Broadcast" not in plan_of(join_lookup(df, prepared_df, ["id"]))


def test_only_medium_sized_inputs_are_repartitioned(
    spark, strained_spark, large_data, awkward_data
):
    assert (
        largest_task_share(
            sizing.spread(inputs.load_bronze(spark, large_data).select("amt"))
        )
        <= 0.5
    )
    for df in (
        inputs.load_bronze(spark, awkward_data),
        inputs.load_bronze(strained_spark, large_data),
    ):
        assert sizing.spread(df) is df


def test_silver_prunes_unused_columns_and_joins(spark, usual_data, plan_of):
    dataset = Dataset(spark, usual_data)
    silver_df = build_silver(
        dataset.transactions(), latest_merchants(dataset.merchant_updates())
    )
    plan = plan_of(silver_df.select("category", "age_group"))
    assert "Join" not in plan
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<category:string,dob:string>"
    ]


def test_filters_and_limits_are_pushed_down(spark, usual_data, plan_of):
    assert "GreaterThan(risk_score,70)" in plan_of(
        merchants.high_risk_merchants(spark, usual_data)
    )
    plan = plan_of(reports.top_merchants_by_fraud(spark, usual_data))
    assert "EqualTo(is_fraud,1)" in plan
    assert "ReadSchema: struct<merchant:string,is_fraud:int>" in plan
    assert "TakeOrderedAndProject" in plan


def test_row_level_check_predicates_are_pushed_down(spark, usual_data, plan_of):
    session = new_session_with_config(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    assert "LessThan(amt,0.0)" in plan_of(
        quality.check_negative_amounts(session, usual_data)
    )
    assert "IsNull(cc_num)" in plan_of(quality.check_null_keys(session, usual_data))
