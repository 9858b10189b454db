"""Hourly Gold pipeline: full or incremental refresh, data quality checks and fraud alerting."""

import logging
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.batch.ledger import (
    read_applied_loads,
    clear_applied_loads,
    record_applied,
)
from tillwatch.operators import gold
from tillwatch.operators.evaluation import (
    LABELLED_FRAUD,
    build_fraud_alert,
    fraud_exposure,
)
from tillwatch.operators.joins import semi_join
from tillwatch.operators.profiling import row_counts
from tillwatch.operators.quality import run_checks
from tillwatch.schemas import BOOLEAN, DOUBLE, LONG, STRING, make_schema
from tillwatch.session import cached, create_literal_df, run_concurrently, unique_name
from tillwatch.sources.lake import LOAD_ID_COLUMN, Lake
from tillwatch.sources.tables import (
    DIM_CUSTOMERS,
    DIM_MERCHANTS,
    DIM_TIME,
    FACT_TRANSACTIONS,
    GOLD_TABLES,
    SILVER_TRANSACTIONS,
    Table,
)

logger = logging.getLogger(__name__)

STAGING_VIEW = "stg_transactions"

CHECK_RESULTS = Table(
    "ops",
    "check_results",
    make_schema(
        check_type=STRING,
        table_name=STRING,
        column_name=STRING,
        failures=LONG,
        should_warn=BOOLEAN,
        should_error=BOOLEAN,
    ),
)
EXPOSURES = Table(
    "ops", "exposures", make_schema(high_risk_count=LONG, total_exposure_amount=DOUBLE)
)
ALERTS = Table("ops", "alerts", EXPOSURES.schema)

_UPDATE_REPORT_SCHEMA = make_schema(
    table_name=STRING,
    rows_before=LONG,
    rows_added=LONG,
    rows_removed=LONG,
    rows_after=LONG,
)


def get_current_run_id() -> str:
    """Return the run ID for the current UTC hour. Retries within the hour overwrite its output."""
    return datetime.now(UTC).strftime("run_%Y%m%d_%H")


def build_model_rows(table: Table, silver: DataFrame) -> DataFrame:
    """Build a Gold table's rows from stored Silver rows. Fact rows retain their load ID."""
    model_builders = {
        FACT_TRANSACTIONS.name: partial(gold.fact_transactions, keep=[LOAD_ID_COLUMN]),
        DIM_CUSTOMERS.name: gold.dim_customers,
        DIM_MERCHANTS.name: lambda df: gold.get_latest_candidates(
            gold.build_merchant_candidates(df)
        ),
        DIM_TIME.name: gold.dim_time,
    }
    return model_builders[table.name](
        silver.select(*gold.STAGING_COLUMNS, LOAD_ID_COLUMN)
    )


def read_gold(lake: Lake) -> dict[str, DataFrame]:
    """Return the stored Gold tables, keyed by name."""
    return {table.name: lake.read(table) for table in GOLD_TABLES}


def refresh_gold(lake: Lake) -> None:
    """Rebuild all four Gold tables from the full Silver table."""
    versions = lake.versions(SILVER_TRANSACTIONS)
    silver = lake.read_stored(SILVER_TRANSACTIONS, list(versions))
    writes = (
        partial(lake.replace, table, build_model_rows(table, silver))
        for table in GOLD_TABLES
    )
    clear_applied_loads(lake)
    run_concurrently(lake.spark, *writes)
    record_applied(lake, versions)


def publish_gold(lake: Lake) -> None:
    """Create the staging view over Silver and register the Gold tables in the catalog."""
    lake.create_layers()
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {lake.sql_name('silver', STAGING_VIEW)} AS "
        f"SELECT {', '.join(gold.STAGING_COLUMNS)} "
        f"FROM {lake.sql_name('silver', SILVER_TRANSACTIONS.name)}"
    )
    for table in GOLD_TABLES:
        lake.register(table)


def describe_models(lake: Lake) -> DataFrame:
    """Return column, row and distinct key counts for the published staging view and Gold tables.

    The view has the same keys as the fact table and reuses its distinct count, so transaction IDs
    are shuffled only once.
    """

    def build_model_struct(
        name: str, materialization: str, df: DataFrame, row_count: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("model"),
            F.lit(materialization).alias("materialized"),
            F.lit(len(df.columns)).alias("column_count"),
            row_count.alias("row_count"),
        )

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        model_structs = [build_model_struct(name, "table", df, F.col("rows"))]
        if name == FACT_TRANSACTIONS.name:
            view_df = lake.spark.table(lake.sql_name("silver", STAGING_VIEW))
            model_structs.insert(
                0,
                build_model_struct(
                    STAGING_VIEW, "view", view_df, F.lit(view_df.count()).cast("long")
                ),
            )
        key_count = F.count_distinct(df.columns[0]).alias("key_count")
        counts_df = df.agg(F.count("*").alias("rows"), key_count)
        return counts_df.select(F.inline(F.array(*model_structs)), "key_count")

    return reduce(DataFrame.union, starmap(describe_table, read_gold(lake).items()))


def update_gold_incrementally(lake: Lake) -> DataFrame:
    """Apply new or changed Silver loads to Gold, producing the same result as a full refresh.

    A load is one streaming micro-batch or one group of backfilled batches. It is reapplied if the
    stream has since recomputed its velocity counts. Each step is idempotent and loads are marked
    as applied last, so the next run completes an interrupted update. Returns the before, added,
    removed and after row counts for each table.
    """
    applied_versions = read_applied_loads(lake)
    counts_before = dict(row_counts(read_gold(lake)).collect())
    if not applied_versions and any(counts_before.values()):
        raise RuntimeError("Gold is out of step with Silver and needs a full refresh.")
    versions = lake.versions(SILVER_TRANSACTIONS)
    pending_loads = [
        load_id
        for load_id, version in versions.items()
        if applied_versions.get(load_id) != version
    ]
    silver = lake.read_stored(SILVER_TRANSACTIONS, pending_loads)

    changed_merchant_count, *_ = run_concurrently(
        lake.spark,
        partial(_upsert_merchants, lake, silver),
        partial(
            lake.rewrite,
            FACT_TRANSACTIONS,
            build_model_rows(FACT_TRANSACTIONS, silver),
            pending_loads,
        ),
        partial(_insert_missing, lake, DIM_CUSTOMERS, silver),
        partial(_insert_missing, lake, DIM_TIME, silver),
    )
    record_applied(lake, versions)

    report_rows = []
    for name, count_after in row_counts(read_gold(lake)).collect():
        removed_count = changed_merchant_count if name == DIM_MERCHANTS.name else 0
        report_rows.append(
            (
                name,
                counts_before[name],
                count_after - counts_before[name] + removed_count,
                removed_count,
                count_after,
            )
        )
    return create_literal_df(lake.spark, _UPDATE_REPORT_SCHEMA, report_rows)


def store_checks(lake: Lake, run: str | None = None) -> DataFrame:
    """Run all data quality checks on the stored Gold tables, then save and return the results.

    Failed checks are recorded without raising, stopping other checks or rolling back the refresh.
    """
    run = run or get_current_run_id()
    lake.append(CHECK_RESULTS, run_checks(read_gold(lake)), run)
    return lake.read(CHECK_RESULTS, [run])


def raise_alert(
    lake: Lake,
    run: str | None = None,
    predicate: Column | str = LABELLED_FRAUD,
    above: int = 0,
) -> DataFrame:
    """Record the fact table's fraud exposure and alert if the high-risk count exceeds `above`.

    Returns this run's alert, if any. Pass `predicate="fraud_flag"` to alert on the detector's
    prediction instead of the label.
    """
    run = run or get_current_run_id()
    lake.append(EXPOSURES, fraud_exposure(lake.read(FACT_TRANSACTIONS), predicate), run)
    exposure_df = lake.read(EXPOSURES, [run])
    logger.info(
        "%s: %d high-risk transactions, exposure %.2f", run, *exposure_df.first()
    )
    alert_df = build_fraud_alert(exposure_df, above)
    lake.append(ALERTS, alert_df, run)
    return alert_df


def run_hourly(
    lake: Lake,
    incremental: bool = False,
    run: str | None = None,
    predicate: Column | str = LABELLED_FRAUD,
    above: int = 0,
) -> str:
    """Update and publish Gold, run data quality checks and alerting, and return the run ID.

    An `incremental` run falls back to a full refresh on the first run or after a Silver correction.
    """
    run = run or get_current_run_id()
    if incremental and read_applied_loads(lake):
        update_gold_incrementally(lake)
    else:
        refresh_gold(lake)
    run_concurrently(
        lake.spark,
        partial(publish_gold, lake),
        partial(store_checks, lake, run),
        partial(raise_alert, lake, run, predicate, above),
    )
    return run


def _insert_missing(lake: Lake, table: Table, silver: DataFrame) -> None:
    """Insert missing dimension rows. Existing rows are shuffled only if their keys match."""
    incoming_df = build_model_rows(table, silver)
    existing_df = semi_join(lake.read(table), incoming_df, table.columns[:1])
    lake.append(table, incoming_df.subtract(existing_df), unique_name("update"))


def _upsert_merchants(lake: Lake, silver: DataFrame) -> int:
    """Upsert merchants from their latest transactions and return how many existing rows changed."""
    public_columns = DIM_MERCHANTS.columns
    merge_keys = public_columns[:1]
    incoming_df = build_model_rows(DIM_MERCHANTS, silver)
    existing_df = semi_join(
        lake.read_stored(DIM_MERCHANTS).drop(LOAD_ID_COLUMN), incoming_df, merge_keys
    )
    with cached(
        gold.get_latest_candidates(existing_df.unionByName(incoming_df))
    ) as latest_df:
        changed_count = (
            existing_df.select(*public_columns)
            .subtract(latest_df.select(*public_columns))
            .count()
        )
        lake.merge(DIM_MERCHANTS, latest_df, merge_keys, keys_from=latest_df)
    return changed_count
