"""Test job boundary conditions on small inputs with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import make_merchant_record, make_transaction, values, write_dataset
from tillwatch.plans import cards, layers, merchants, profiling, reports, streams

NOON = datetime(2024, 1, 10, 12)
HOUR, DAY = 3600, 86_400
NEW_YORK = {"merch_lat": 40.7, "merch_long": -74}
LOS_ANGELES = {"merch_lat": 34, "merch_long": -118}


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def sale(seconds=0, **changes):
    return (
        make_transaction(
            transaction_id=f"t{seconds}",
            event_timestamp=str(seconds_after_noon(seconds)),
        )
        | changes
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, txns=(), records=()):
        data_dir = write_dataset(
            tmp_path, card_transactions=txns, merchant_updates=records
        )
        return job(spark, data_dir)

    return run_job


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            reports.amount_by_fraud_status,
            ["avg_amount", "median_amount"],
            [(5e19, 5e19)],
        ),
        (reports.top_customers_by_spend, ["total_spend"], [1e20]),
        (reports.top_merchants_by_avg_amount, ["avg_transaction_amount"], [5e19]),
        (
            reports.dashboard_daily_trend,
            ["total_amount", "fraud_amount"],
            [(1e20, 1e20)],
        ),
        (reports.dashboard_star_totals, ["total_amount"], [1e20]),
        (reports.threshold_cost_curve, ["missed_amount"], [0, 2, 1e20]),
        (profiling.top_by_mean_amount, ["mean_amount"], [5e19]),
        (layers.fraud_alert, ["total_exposure_amount"], [1e20]),
        (merchants.merchants_missing_from_feed, ["total_amount"], [1e20]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_aggregates_include_amounts_that_overflow_decimal(run, job, columns, expected):
    result_df = run(job, [sale(amt=1e20, is_fraud=1), sale(amt=2.0, is_fraud=1)])
    assert sorted(set(values(result_df, *columns))) == expected


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (streams.stream_velocity_windows, "total_amount"),
        (streams.stream_card_bursts, "total_amount"),
        (streams.stream_alert_windows, "total_exposure_amount"),
    ],
)
def test_monitor_state_preserves_amounts_that_overflow_decimal(run, job, column):
    assert set(values(run(job, [sale(amt=2.0**100)] * 3), column)) == {3 * 2.0**100}


@pytest.mark.parametrize("amounts", [[1e-9, 3e-9], [9e19] * 200], ids=["tiny", "large"])
def test_means_preserve_precision_for_extreme_amounts(run, amounts):
    result_df = run(
        reports.top_merchants_by_avg_amount, [sale(amt=amount) for amount in amounts]
    )
    assert values(result_df, "avg_transaction_amount") == [
        pytest.approx(sum(amounts) / len(amounts), rel=1e-12, abs=0)
    ]


def test_rolling_windows_exclude_lower_bound(run):
    amounts = {0: 1e300, HOUR - 1: 2.0, HOUR: 0.1, DAY - 1: 0.2, DAY: 1e20}
    result_df = run(
        cards.rolling_velocity,
        [sale(seconds, amt=amt) for seconds, amt in amounts.items()],
    )
    columns = "txn_count_1h", "amount_1h", "txn_count_24h", "amount_24h"
    assert values(result_df.orderBy("event_time"), *columns) == [
        (1, 1e300, 1, 1e300),
        (2, 1e300, 2, 1e300),
        (2, 2.1, 3, 1e300),
        (1, 0.2, 4, 1e300),
        (2, 1e20, 4, 1e20),
    ]


def test_impossible_travel_flags_only_trips_above_speed_threshold(run):
    txns = [
        sale(0, transaction_id="east", **NEW_YORK),
        sale(0, transaction_id="west", **LOS_ANGELES),
        sale(4 * HOUR, transaction_id="back", **LOS_ANGELES),
        sale(9 * HOUR, transaction_id="by plane", **NEW_YORK),
    ]
    flagged_trips = values(
        run(cards.impossible_travel, txns * 2), "transaction_id", "speed_kmh"
    )
    assert sorted(flagged_trips) == [
        ("back", pytest.approx(3920 / 4, rel=0.01)),
        ("east", math.inf),
    ]


def test_common_points_of_purchase_use_week_before_each_cards_first_fraud(run):
    visit_offsets = {
        "a week before": -7 * DAY,
        "too early": -7 * DAY - 1,
        "same second": 0,
    }
    txns = [sale(cc_num="unharmed", merchant="a week before")]
    for card in "abc":
        txns += [
            sale(seconds, cc_num=card, merchant=name)
            for name, seconds in visit_offsets.items()
        ]
        txns += [sale(seconds, cc_num=card, is_fraud=1) for seconds in (0, DAY)]
    assert values(run(cards.common_points_of_purchase, txns)) == [
        ("a week before", 4, 3, 75)
    ]


def test_burst_continues_across_gap_of_exactly_15_minutes(run):
    bursts_df = run(streams.stream_card_bursts, map(sale, [0, 900, 1800, 2701, 2702]))
    assert values(bursts_df.drop("cc_num_hash")) == [
        (seconds_after_noon(0), seconds_after_noon(1800), 3, 30)
    ]


def test_sliding_window_includes_start_and_excludes_end(run):
    windows_df = run(
        streams.stream_velocity_windows, map(sale, [0, 899, HOUR - 1, HOUR])
    )
    assert values(windows_df.drop("cc_num_hash")) == [
        (seconds_after_noon(0), seconds_after_noon(HOUR), 3, 30)
    ]


def test_slot_split_across_micro_batches_is_counted_once_per_window(
    spark, lake, tmp_path
):
    for delivery in ({0: 1.0, 2700: 2.0}, {1: 4.0}, {899: None, -1: 8.0}):
        txns = [sale(seconds, amt=amt) for seconds, amt in delivery.items()]
        data_dir = write_dataset(tmp_path, card_transactions=txns)
        windows_df = streams.stream_velocity_windows(spark, data_dir, lake.root)
    assert sorted(values(windows_df, "window_start", "txn_count", "total_amount")) == [
        (seconds_after_noon(-2700), 4, 13),
        (seconds_after_noon(-1800), 4, 13),
        (seconds_after_noon(-900), 4, 13),
        (seconds_after_noon(0), 4, 7),
    ]


def test_alert_window_includes_start_and_excludes_end(run):
    txns = [
        *(sale(seconds, amt=200.01) for seconds in (0, 899, 900)),
        sale(1, amt=200.0),
    ]
    assert sorted(values(run(streams.stream_alert_windows, txns))) == [
        (seconds_after_noon(0), seconds_after_noon(900), 2, 400.02),
        (seconds_after_noon(900), seconds_after_noon(1800), 1, 200.01),
    ]


def test_spike_requires_five_prior_batch_transactions_and_over_8x_their_mean(run):
    baseline_txns = [sale(amt=0.7, batch_id=1)] * 5 + [
        sale(amt=0.7, batch_id=1, cc_num="new")
    ] * 4
    candidate_txns = [
        sale(amt=amount, batch_id=2) for amount in (5.6, 5.61, 5.61, 1e25)
    ]
    candidate_txns += [
        sale(amt=amount, batch_id=2, cc_num="new") for amount in (0.7, 100.0)
    ]
    result_df = run(streams.stream_spend_spikes, baseline_txns + candidate_txns)
    spikes = values(result_df, "amt", "prior_count", "prior_mean")
    assert sorted(spikes) == [(5.61, 5, 0.7), (5.61, 5, 0.7), (1e25, 5, 0.7)]


def test_cost_curve_breaks_ties_by_lowest_threshold(run):
    txns = [
        sale(amt=300.0, is_fraud=1),
        sale(amt=5.0, is_fraud=1),
        sale(cc_num="honest"),
    ]
    curve_df = run(reports.threshold_cost_curve, txns).orderBy("threshold")
    assert values(curve_df, "total_cost") == [15, *[10] * 5, *[305] * 16]
    assert values(curve_df.filter("is_best"), "threshold") == [5]


def test_ablation_misses_fraud_only_when_remaining_score_is_below_threshold(run):
    records = [make_merchant_record(risk_score=70, is_blacklisted=True)]
    result_df = run(reports.signal_ablation, [sale(amt=200.01, is_fraud=1)], records)
    required_signals = values(result_df.filter("false_negatives = 1"), "left_out")
    assert sorted(required_signals) == ["high_amount_flag", "high_risk_merchant_flag"]
    assert values(result_df.filter("false_negatives = 0"), "true_positives") == [1] * 3


def test_rolling_fraud_rate_spans_seven_calendar_days(run):
    txns = [sale(0, is_fraud=1), sale(6 * DAY), sale(7 * DAY)]
    trend_df = run(reports.dashboard_daily_trend, txns).orderBy("date")
    assert values(trend_df, "date", "fraud_amount", "fraud_rate_7d_pct") == [
        (date(2024, 1, 10), 10, 100),
        (date(2024, 1, 16), 0, 50),
        (date(2024, 1, 17), 0, 0),
    ]


def test_heatmap_groups_by_latest_merchant_category(run):
    sunday_txn = sale(4 * DAY - 12 * HOUR, category="fuel", batch_id=2)
    txns = [sale(0, amt=300.0), sale(HOUR - 1), sunday_txn]
    columns = (
        "merchant_category",
        "day_of_week",
        "hour_of_day",
        "txn_count",
        "avg_risk_score",
    )
    cells = values(run(reports.dashboard_risk_heatmap, txns), *columns)
    assert sorted(cells) == [("fuel", 0, 0, 1, 0), ("fuel", 3, 12, 2, 12.5)]


def test_star_totals_count_customer_with_multiple_addresses_once(run):
    txns = [sale(state="XB"), sale(state="XA"), sale(state="XB", cc_num="other")]
    totals_df = run(reports.dashboard_star_totals, txns).filter("total_level IN (3, 7)")
    columns = "total_level", "state", "txn_count", "customer_count"
    assert sorted(values(totals_df, *columns)) == [
        (3, "XA", 2, 1),
        (3, "XB", 1, 1),
        (7, None, 3, 2),
    ]


def test_customer_history_adds_version_on_return_to_previous_address(run):
    txns = [
        sale(seconds, city=city)
        for seconds, city in enumerate(["A", None, "A", "B", "A"])
    ]
    history_df = run(cards.customer_history, txns).orderBy("version")
    assert values(
        history_df, "version", "city", "valid_from", "valid_to", "txn_count"
    ) == [
        (1, "A", seconds_after_noon(0), seconds_after_noon(3), 2),
        (2, "B", seconds_after_noon(3), seconds_after_noon(4), 1),
        (3, "A", seconds_after_noon(4), None, 1),
    ]


def test_merchant_history_breaks_timestamp_ties_by_highest_risk_score(run):
    records = [
        make_merchant_record(
            last_updated=seconds_after_noon(seconds).isoformat(), risk_score=score
        )
        for seconds, score in [(0, 10), (1, 10), (2, 10), (2, 80)]
    ]
    history_df = run(merchants.merchant_risk_history, records=records).orderBy(
        "version"
    )
    assert values(history_df, "risk_score", "valid_from", "valid_to") == [
        (10, seconds_after_noon(0), seconds_after_noon(2)),
        (80, seconds_after_noon(2), None),
    ]


def test_reidentification_risk_counts_card_in_each_of_its_equivalence_classes(run):
    txns = [
        sale(cc_num="a"),
        sale(cc_num="a"),
        sale(cc_num="b"),
        sale(cc_num="b", zip=None),
    ]
    assert sorted(values(run(cards.reidentification_risk, txns))) == [
        (1, 1, 1, 1),
        (2, 1, 2, 3),
    ]
