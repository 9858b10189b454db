"""Registry of the reports built from the stored layers, and their input tables."""

from pyspark.sql import DataFrame

from tillwatch.operators import (
    breakdowns,
    dashboards,
    evaluation,
    merchants,
    profiling,
    reports,
)
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import (
    BRONZE_MERCHANT_UPDATES,
    BRONZE_TRANSACTIONS,
    DIM_CUSTOMERS,
    DIM_MERCHANTS,
    FACT_TRANSACTIONS,
    SILVER_TRANSACTIONS,
)
from tillwatch.sources.warehouse import Warehouse

_REPORTS_BY_INPUT = (
    (
        [BRONZE_TRANSACTIONS],
        [
            profiling.table_info,
            profiling.null_counts,
            profiling.distinct_counts,
            profiling.duplicate_keys,
            profiling.transaction_totals,
            profiling.describe_numeric,
            profiling.class_balance,
            breakdowns.top_values,
            breakdowns.top_by_fraud_share,
            breakdowns.top_by_mean_amount,
            reports.top_customers_by_spend,
            reports.top_merchants_by_avg_amount,
        ],
    ),
    (
        [BRONZE_MERCHANT_UPDATES],
        [
            merchants.latest_merchants,
            merchants.high_risk_merchants,
            merchants.blacklisted_merchants,
        ],
    ),
    (
        [SILVER_TRANSACTIONS],
        [
            reports.fraud_rate_by_category,
            reports.fraud_rate_by_state,
            reports.fraud_rate_by_merchant,
            reports.fraud_rate_by_time_period,
            reports.fraud_rate_by_day_type,
            reports.fraud_rate_by_hour,
            reports.fraud_rate_by_risk_bucket,
            reports.fraud_rate_by_gender,
            reports.fraud_rate_by_signals,
            reports.fraud_rate_by_age_group,
            reports.amount_by_fraud_status,
            reports.top_merchants_by_volume,
            reports.top_merchants_by_fraud,
            reports.top_merchants_by_flags,
            reports.merchant_compliance,
            evaluation.flag_rate,
            evaluation.confusion_matrix,
            evaluation.precision_recall,
            evaluation.threshold_cost_curve,
        ],
    ),
    ([FACT_TRANSACTIONS], [evaluation.fraud_exposure, dashboards.daily_trend]),
    ([FACT_TRANSACTIONS, DIM_MERCHANTS], [dashboards.risk_heatmap]),
    ([FACT_TRANSACTIONS, DIM_CUSTOMERS, DIM_MERCHANTS], [dashboards.star_totals]),
)

STORED_REPORTS = {
    report.__name__: (report, tables)
    for tables, group in _REPORTS_BY_INPUT
    for report in group
}


def build_stored_report(store: Lake | Warehouse, name: str) -> DataFrame:
    """Build the named report in `STORED_REPORTS` from the current table contents."""
    report, tables = STORED_REPORTS[name]
    return report(*map(store.read, tables))
