"""Test that approximate aggregates stay within their error bounds and sampling is unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import (
    make_dataframe,
    run_sql,
    make_transaction,
    values,
    write_dataset,
)
from tillwatch.operators.sampling import sample_rows
from tillwatch.plans import inputs, intake, profiling, profiling_sql, streams
from tillwatch.plans.inputs_sql import EVENT_TIME, TRANSACTION_HISTORY
from tillwatch.schemas import STRING, TRANSACTION, make_schema


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_heavy_hitters_match(heavy_hitters_df, data_dir):
    sql = "SELECT merchant, count(*) FROM card_transactions WHERE merchant NOT NULL GROUP BY ALL"
    counts = dict(fetch_sql_rows(data_dir, sql))
    estimates = dict(values(heavy_hitters_df))
    error_bound = sum(counts.values()) / 1000
    assert {name for name, count in counts.items() if count >= 2 * error_bound} <= set(
        estimates
    )
    for name, estimate in estimates.items():
        assert counts[name] >= error_bound
        assert abs(estimate - counts[name]) <= error_bound


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    exact = run_sql(data, profiling_sql.COLUMN_PROFILE).to_pylist()
    expected = {
        row["column_name"]: approx_count(row["distinct_count"]) for row in exact
    }
    assert dict(values(profiling.approx_column_distincts(spark, data))) == expected


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data):
    sql = f"""SELECT category, is_fraud, list(amt ORDER BY amt) FROM {TRANSACTION_HISTORY}
        WHERE amt IS NOT NULL AND is_fraud IS NOT NULL GROUP BY ALL"""
    groups = {
        (category, label): amounts
        for category, label, amounts in fetch_sql_rows(data, sql)
    }
    estimates = values(profiling.approx_amount_quantiles(spark, data))
    assert len(estimates) == 5 * len(groups)
    for category, label, percentile, count, amount in estimates:
        amounts = groups[category, label]
        ranks = range(
            bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
        )
        assert count == len(amounts)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_approx_daily_and_weekly_active_cards_are_within_tolerance(spark, data):
    sql = f"""SELECT category, ({EVENT_TIME})::DATE AS day, list(cc_num) FROM card_transactions
        WHERE cc_num IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
    daily_rows = fetch_sql_rows(data, sql)
    expected = {}
    for category, day, cards in daily_rows:
        weekly_cards = (
            row[2]
            for row in daily_rows
            if row[0] == category and 0 <= (day - row[1]).days < 7
        )
        expected[category, day] = (
            len(cards),
            approx_count(len(set(cards))),
            approx_count(len(set().union(*weekly_cards))),
        )
    estimates = values(profiling.approx_active_cards(spark, data))
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_heavy_hitter_counts_are_within_error_bound(spark, data):
    assert_heavy_hitters_match(streams.approx_heavy_merchants(spark, data), data)


def test_heavy_hitters_survive_restarts_and_high_cardinality_batches(
    spark, lake, tmp_path
):
    batches = [
        ["early"] * 130 + ["faded"] * 55,
        [f"rare {i}" for i in range(30_000)] + ["steady"] * 65,
        [f"other {i}" for i in range(30_000)] + ["steady"] * 65,
    ]
    for names in batches:
        data_dir = write_dataset(
            tmp_path, card_transactions=[make_transaction(merchant=n) for n in names]
        )
        heavy_hitters_df = streams.approx_heavy_merchants(spark, data_dir, lake.root)
        assert_heavy_hitters_match(heavy_hitters_df, data_dir)
    assert set(values(heavy_hitters_df, "merchant")) == {"early", "steady"}


def test_replay_sample_has_exact_size_and_matches_history_distribution(
    spark, large_data
):
    history = values(inputs.load_bronze(spark, large_data))
    sample = values(intake.sample_for_replay(spark, large_data))
    assert len(sample) == 20_000
    assert Counter(sample) <= Counter(history)
    for column_index in map(TRANSACTION.names.index, ("merchant", "category")):
        sample_counts = Counter(row[column_index] for row in sample)
        for value, count in Counter(row[column_index] for row in history).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(history), abs=0.01
            )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, awkward_data):
    df = inputs.load_bronze(spark, awkward_data)
    sample_counts = Counter(values(sample_rows(df, 100)))
    assert (
        Counter(values(sample_rows(df.orderBy("amt").repartition(5), 100)))
        == sample_counts
    )
    assert Counter(values(sample_rows(df, 100, seed=1))) != sample_counts


def test_duplicate_rows_are_sampled_uniformly(spark):
    texts = (
        ["copy"] * 10_000 + [None] * 5_000 + [f"pair {n // 2}" for n in range(15_000)]
    )
    df = make_dataframe(
        spark, make_schema(text=STRING), [{"text": text} for text in texts]
    )
    sample_counts = Counter(values(sample_rows(df, 3_000)))
    assert sample_counts.total() == 3_000
    assert (sample_counts["copy"], sample_counts[None]) == pytest.approx(
        (1_000, 500), abs=100
    )


def test_sample_size_boundaries(spark):
    assert [sample_rows(spark.range(5), n).count() for n in (0, 4, 5, 6)] == [
        0,
        4,
        5,
        5,
    ]
