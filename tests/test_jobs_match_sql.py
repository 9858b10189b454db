"""Compare jobs with their reference SQL on typical, edge-case and empty datasets."""

import pytest

from tests.support import assert_same_table, run_sql, side_by_side
from tillwatch.plans import (
    cards,
    cards_sql,
    intake,
    intake_sql,
    layers,
    layers_sql,
    merchants,
    merchants_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    intake.merchant_feed_gate: intake_sql.VALID_MERCHANT_RECORDS,
    intake.merchant_feed_quarantine: intake_sql.REJECTED_MERCHANT_RECORDS,
    streams.stream_bronze_transactions: streams_sql.BRONZE_TRANSACTIONS,
    streams.stream_bronze_merchants: streams_sql.BRONZE_MERCHANT_UPDATES,
    streams.stream_silver: streams_sql.SILVER_TRANSACTIONS,
    streams.run_streams_with_restart: streams_sql.ROWS_PER_BATCH,
    streams.stream_merchant_upsert: streams_sql.CURRENT_MERCHANTS,
    streams.stream_scores_live_feed: streams_sql.SCORES_AT_ARRIVAL,
    streams.stream_blacklist_lookback: streams_sql.SALES_BEFORE_BLACKLISTING,
    streams.stream_drop_redeliveries: streams_sql.DEDUPLICATED_DELIVERIES,
    streams.stream_velocity_windows: streams_sql.VELOCITY_WINDOWS,
    streams.stream_card_bursts: streams_sql.CARD_BURSTS,
    streams.stream_alert_windows: streams_sql.ALERT_WINDOWS,
    streams.stream_spend_spikes: streams_sql.SPEND_SPIKES,
    layers.setup_layers: layers_sql.LAYER_CONTENTS,
    layers.build_silver: layers_sql.SILVER_TRANSACTIONS,
    layers.rescore_after_feed: layers_sql.SCORE_CHANGES,
    layers.merge_transactions: layers_sql.FINAL_TRANSACTIONS,
    layers.stg_transactions: layers_sql.STAGED_TRANSACTIONS,
    layers.fact_transactions: layers_sql.FACT_TRANSACTIONS,
    layers.dim_customers: layers_sql.DIM_CUSTOMERS,
    layers.dim_merchants: layers_sql.DIM_MERCHANTS,
    layers.dim_time: layers_sql.DIM_TIME,
    layers.refresh_gold: layers_sql.MODEL_SIZES,
    layers.refresh_gold_incremental: layers_sql.GOLD_CHANGES,
    layers.fraud_alert: layers_sql.FRAUD_ALERT,
    quality.run_gold_checks: quality_sql.GOLD_CHECK_RESULTS,
    quality.check_null_keys: quality_sql.NULL_KEYS,
    quality.check_unique_customers: quality_sql.DUPLICATE_CUSTOMERS,
    quality.check_negative_amounts: quality_sql.NEGATIVE_AMOUNTS,
    quality.check_relationships: quality_sql.ORPHANED_KEYS,
    quality.duplicate_transaction_ids: quality_sql.DUPLICATE_TRANSACTION_IDS,
    quality.bronze_totals: quality_sql.BRONZE_TOTALS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.describe_numeric: profiling_sql.NUMERIC_STATISTICS,
    profiling.describe_amount_by_label: profiling_sql.AMOUNT_STATISTICS_BY_LABEL,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.top_values: profiling_sql.TOP_VALUES,
    profiling.top_by_fraud_share: profiling_sql.TOP_BY_FRAUD_SHARE,
    profiling.top_by_mean_amount: profiling_sql.TOP_BY_MEAN_AMOUNT,
    profiling.frequent_merchant_transactions: profiling_sql.FREQUENT_MERCHANT_TRANSACTIONS,
    profiling.preview_transactions: profiling_sql.FIRST_TRANSACTIONS,
    reports.fraud_rate_by_category: reports_sql.FRAUD_RATE_BY_CATEGORY,
    reports.fraud_rate_by_state: reports_sql.FRAUD_RATE_BY_STATE,
    reports.fraud_rate_by_merchant: reports_sql.FRAUD_RATE_BY_MERCHANT,
    reports.fraud_rate_by_time_period: reports_sql.FRAUD_RATE_BY_TIME_PERIOD,
    reports.fraud_rate_by_day_type: reports_sql.FRAUD_RATE_BY_DAY_TYPE,
    reports.fraud_rate_by_hour: reports_sql.FRAUD_RATE_BY_HOUR,
    reports.fraud_rate_by_gender: reports_sql.FRAUD_RATE_BY_GENDER,
    reports.fraud_rate_by_risk_bucket: reports_sql.FRAUD_RATE_BY_RISK_BUCKET,
    reports.fraud_rate_by_signals: reports_sql.FRAUD_RATE_BY_SIGNALS,
    reports.fraud_rate_by_age_group: reports_sql.FRAUD_RATE_BY_AGE_GROUP,
    reports.amount_by_fraud_status: reports_sql.AMOUNT_BY_FRAUD_STATUS,
    reports.top_customers_by_spend: reports_sql.TOP_CUSTOMERS_BY_SPEND,
    reports.top_merchants_by_avg_amount: reports_sql.TOP_MERCHANTS_BY_AVG_AMOUNT,
    reports.top_merchants_by_volume: reports_sql.TOP_MERCHANTS_BY_VOLUME,
    reports.top_merchants_by_fraud: reports_sql.TOP_MERCHANTS_BY_FRAUD,
    reports.top_merchants_by_flags: reports_sql.TOP_MERCHANTS_BY_FLAGS,
    reports.merchant_compliance: reports_sql.MERCHANT_COMPLIANCE,
    reports.detector_evaluation: reports_sql.DETECTOR_EVALUATION,
    reports.signal_ablation: reports_sql.SIGNAL_ABLATION,
    reports.threshold_cost_curve: reports_sql.THRESHOLD_COSTS,
    reports.dashboard_daily_trend: reports_sql.DAILY_TREND,
    reports.dashboard_risk_heatmap: reports_sql.RISK_HEATMAP,
    reports.dashboard_star_totals: reports_sql.STAR_SCHEMA_TOTALS,
    merchants.latest_merchants: merchants_sql.LATEST_MERCHANTS,
    merchants.high_risk_merchants: merchants_sql.HIGH_RISK_VERSIONS,
    merchants.blacklisted_merchants: merchants_sql.BLACKLISTED_VERSIONS,
    merchants.distinct_merchants: merchants_sql.DISTINCT_MERCHANTS,
    merchants.merchants_missing_from_feed: merchants_sql.MERCHANTS_MISSING_FROM_FEED,
    merchants.merchant_risk_history: merchants_sql.RISK_PERIODS,
    merchants.point_in_time_scoring: merchants_sql.SCORES_AT_EVENT_TIME,
    cards.customer_history: cards_sql.CUSTOMER_PERIODS,
    cards.rolling_velocity: cards_sql.ROLLING_VELOCITY,
    cards.distance_signal: cards_sql.DISTANCES_FROM_HOME,
    cards.impossible_travel: cards_sql.IMPOSSIBLE_TRAVEL,
    cards.common_points_of_purchase: cards_sql.COMMON_POINTS_OF_PURCHASE,
    cards.linked_card_groups: cards_sql.CARD_GROUPS,
    cards.fraud_risk_propagation: cards_sql.PROPAGATED_RISK,
    cards.salted_masked_export: cards_sql.MASKED_EXPORT,
    cards.reidentification_risk: cards_sql.ANONYMITY_GROUP_SIZES,
}

# Session and dataset fixture names for each scenario.
SCENARIOS = {
    "usual": ("spark", "usual_data"),
    "awkward": ("spark", "awkward_data"),
    "strained": ("strained_spark", "awkward_data"),
    "empty": ("spark", "empty_data"),
}


@pytest.fixture(scope="module")
def results(request):
    def resolve_args(job, scenario):
        return job, *map(request.getfixturevalue, SCENARIOS[scenario])

    def run_job_and_sql(job, session, data_dir):
        return job(session, data_dir).toArrow(), run_sql(data_dir, REFERENCE_SQL[job])

    with side_by_side(request, run_job_and_sql, resolve_args) as futures:
        yield futures


@pytest.mark.parametrize("job", REFERENCE_SQL)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job_rows_and_types_match_reference_sql(request, results, scenario, job):
    actual, expected = results[request.node].result()
    assert (
        scenario == "empty" or expected.num_rows
    ), "two empty results would prove nothing"
    assert_same_table(actual, expected)
