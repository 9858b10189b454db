"""Stateful streams that detect transaction patterns across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.numbers import Money
from tillwatch.functions.personal import card_digest, digest_to_hex
from tillwatch.functions.times import event_time
from tillwatch.operators import activity
from tillwatch.operators.activity import ACTIVITY_SPAN
from tillwatch.operators.history import deduplicate_deliveries
from tillwatch.operators.ingest import decode_transactions
from tillwatch.operators.joins import semi_join
from tillwatch.operators.merchants import enrich, latest_merchants
from tillwatch.operators.scoring import add_velocity, score, filter_risky_merchants
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import (
    ARRIVAL,
    BOOLEAN,
    BINARY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    make_schema,
)
from tillwatch.session import cached
from tillwatch.sizing import measured
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Table
from tillwatch.streaming.runner import MicroBatch, start_stream
from tillwatch.streaming.state import (
    RunningTotals,
    LogAggregator,
    read_prior_rows_in_time_range,
    read_rows_to_reprocess,
)

_WINDOW_SCHEMA = make_schema(window_start=TIMESTAMP, window_end=TIMESTAMP)
_SPAN_COLUMNS = ("first_second", "last_second")
_ACTIVITY_INPUT_COLUMNS = ("transaction_id", "event_timestamp", "cc_num", "amt")

FIRST_DELIVERIES = Table(
    "monitors",
    "first_deliveries",
    make_schema(
        make_schema(transaction_id=STRING),
        ARRIVAL,
        event_timestamp=STRING,
        merchant=STRING,
        amt=DOUBLE,
        is_fraud=INT,
    ),
)

CARD_SLOTS = Table("state", "card_slots", ACTIVITY_SPAN)
VELOCITY_WINDOWS = Table(
    "monitors",
    "velocity_windows",
    make_schema(
        make_schema(cc_num_hash=STRING),
        _WINDOW_SCHEMA,
        txn_count=LONG,
        total_amount=DOUBLE,
    ),
)

# A burst is inserted with `change` 1 and retracted with -1 when later rows modify it.
BURST_LOG = Table("state", "burst_log", make_schema(ACTIVITY_SPAN, change=LONG))

ALERT_WINDOWS = RunningTotals("monitors", "alert_windows", _WINDOW_SCHEMA)
ALERT_INPUTS = Table(
    "state",
    "alert_inputs",
    make_schema(
        batch_id=LONG,
        card=BINARY,
        event_time=TIMESTAMP,
        amt=DOUBLE,
        risk_score=INT,
        is_blacklisted=BOOLEAN,
    ),
)

PURCHASES = Table(
    "state",
    "purchases",
    make_schema(transaction_id=STRING, card=BINARY, batch_id=LONG, amt=DOUBLE),
)
CARD_SPEND = LogAggregator(PURCHASES, "card")
SPEND_SPIKES = Table(
    "monitors",
    "spend_spikes",
    make_schema(
        transaction_id=STRING,
        cc_num_hash=STRING,
        batch_id=LONG,
        amt=DOUBLE,
        prior_count=LONG,
        prior_mean=DOUBLE,
    ),
    make_schema(card=BINARY),
)

HEAVY_MERCHANTS = Table(
    "monitors", "heavy_merchants", make_schema(merchant=STRING, approx_count=LONG)
)


def stream_deduplicated_transactions(
    messages: DataFrame, history: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Emit the first message for each transaction id that is not already in `history`.

    The output table is also the deduplication state, so duplicates are dropped however late they
    arrive. If an earlier message arrives out of order, it replaces the one already emitted.
    """
    key_cols = ["transaction_id"]

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            decode_transactions(batch.rows).select(*FIRST_DELIVERIES.columns)
        ) as decoded:
            emitted = batch.earlier(FIRST_DELIVERIES).select(*key_cols, *ARRIVAL.names)
            candidates = decoded.withColumn("is_fresh", F.lit(True)).unionByName(
                semi_join(emitted, decoded, key_cols), allowMissingColumns=True
            )
            deduplicated = deduplicate_deliveries(candidates, history)
            new_rows = batch.append(FIRST_DELIVERIES, deduplicated.filter("is_fresh"))
        if batch.epoch:
            superseded = read_rows_to_reprocess(
                batch, FIRST_DELIVERIES, new_rows, key_cols
            )
            lake.delete(FIRST_DELIVERIES, superseded.select(*ARRIVAL.names))

    return start_stream(lake, "first_deliveries", messages, process_batch, every)


def stream_velocity_windows(
    transactions: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each card's sliding one-hour event-time windows that reach the velocity threshold."""

    def process_batch(batch: MicroBatch) -> None:
        new_slots = batch.append(CARD_SLOTS, activity.aggregate_card_slots(batch.rows))
        prior_slots = read_prior_rows_in_time_range(
            batch, CARD_SLOTS, new_slots, "card", activity.WINDOW_SECONDS, _SPAN_COLUMNS
        )
        windows = activity.find_high_velocity_windows(
            new_slots, prior_slots, rules.high_velocity_from
        )
        lake.merge(
            VELOCITY_WINDOWS, windows, ["cc_num_hash", "window_start"], top_up=True
        )

    source = transactions.select(*_ACTIVITY_INPUT_COLUMNS)
    return start_stream(lake, "velocity_windows", source, process_batch, every)


def stream_card_bursts(
    transactions: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Sessionize each card's closely spaced transactions into bursts; see `read_card_bursts`.

    Bursts are never finalized, because a late row may extend one or merge two adjacent ones.
    """

    def process_batch(batch: MicroBatch) -> None:
        slots = activity.aggregate_card_slots(batch.rows)
        if batch.epoch == 0:
            batch.append(
                BURST_LOG, _to_changelog_entries(activity.merge_bursts(slots), 1)
            )
            return
        with cached(slots) as new_slots:
            prior_entries = read_prior_rows_in_time_range(
                batch,
                BURST_LOG,
                new_slots,
                "card",
                activity.SLOT_SECONDS,
                _SPAN_COLUMNS,
            )
            existing = _compute_net_changes(prior_entries).drop("change")
            merged = activity.merge_bursts(new_slots.unionByName(existing))
            batch.append(
                BURST_LOG,
                _compute_net_changes(
                    _to_changelog_entries(merged, 1).union(
                        _to_changelog_entries(existing, -1)
                    )
                ),
            )

    return start_stream(
        lake,
        "card_bursts",
        transactions.select(*_ACTIVITY_INPUT_COLUMNS),
        process_batch,
        every,
    )


def read_card_bursts(lake: Lake, min_rows: int = 3) -> DataFrame:
    """Return the current bursts that have at least `min_rows` transactions."""
    return _compute_net_changes(
        lake.read(BURST_LOG).filter(F.col("txn_count") >= min_rows)
    ).select(
        digest_to_hex().alias("cc_num_hash"),
        F.timestamp_seconds("first_second").alias("first_time"),
        F.timestamp_seconds("last_second").alias("last_time"),
        "txn_count",
        Money.named().as_double().alias("total_amount"),
    )


def stream_alert_windows(
    transactions: DataFrame,
    updates: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate flagged transactions per 15-minute event-time window; see `read_alert_windows`.

    When more rows of a card's arrival batch arrive, its previous contribution is retracted first.
    """
    merchants = measured(filter_risky_merchants(latest_merchants(updates), rules))

    def compute_alert_deltas(sales: DataFrame, sign: int) -> DataFrame:
        scoring_input = sales.withColumns(
            {"cc_num": F.col("card"), "transaction_id": F.lit("")}
        )
        return (
            score(add_velocity(scoring_input), rules)
            .filter("fraud_flag")
            .select(F.window("event_time", "15 minutes"), "amt")
            .select("window.*", *activity.totals_delta_columns(sign))
            .toDF(*ALERT_WINDOWS.table.columns)
        )

    def process_batch(batch: MicroBatch) -> None:
        sales = enrich(batch.rows.dropna(subset=["transaction_id"]), merchants)
        keyed_sales = sales.withColumns(
            {"card": card_digest(), "event_time": event_time()}
        )
        new_rows = batch.append(ALERT_INPUTS, keyed_sales)
        prior_rows = read_rows_to_reprocess(batch, ALERT_INPUTS, new_rows, ["batch_id"])
        ALERT_WINDOWS.add(
            batch,
            compute_alert_deltas(new_rows.unionByName(prior_rows), 1).union(
                compute_alert_deltas(prior_rows, -1)
            ),
        )

    source = transactions.select(*_ACTIVITY_INPUT_COLUMNS, "merchant", "batch_id")
    return start_stream(lake, "alert_windows", source, process_batch, every)


def read_alert_windows(lake: Lake) -> DataFrame:
    """Return the count and total amount of flagged transactions per 15-minute window."""
    return lake.read(ALERT_WINDOWS.table).select(
        *_WINDOW_SCHEMA.names,
        F.col("txn_count").alias("high_risk_count"),
        Money.named().as_double().alias("total_exposure_amount"),
    )


def stream_spend_spikes(
    transactions: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Detect purchases far above the card's average spend in earlier arrival batches.

    A card's stored purchases are re-evaluated if more rows arrive for the same or an earlier batch.
    """

    def process_batch(batch: MicroBatch) -> None:
        new_rows = batch.append(PURCHASES, activity.filter_purchases(batch.rows))
        rows_to_reprocess = read_rows_to_reprocess(batch, PURCHASES, new_rows, ["card"])
        prior_totals = (
            CARD_SPEND.before(batch, new_rows)
            .unionByName(
                rows_to_reprocess.select("card", *activity.totals_delta_columns(-1))
            )
            .groupBy("card")
            .agg(*activity.totals_agg_columns())
        )
        spikes = activity.spend_spikes(
            new_rows.unionByName(rows_to_reprocess), prior_totals
        )
        if batch.epoch:
            stale_spikes = read_rows_to_reprocess(
                batch, SPEND_SPIKES, new_rows, ["card"]
            )
            lake.delete(SPEND_SPIKES, stale_spikes.select("card", "batch_id"))
        batch.append(SPEND_SPIKES, spikes.withColumn("cc_num_hash", digest_to_hex()))

    source = transactions.select("transaction_id", "cc_num", "batch_id", "amt")
    return start_stream(lake, "spend_spikes", source, process_batch, every)


def stream_heavy_merchants(
    transactions: DataFrame,
    lake: Lake,
    min_share: float = 0.002,
    every: str | None = None,
) -> StreamingQuery:
    """Track heavy hitters: every merchant with at least `min_share` of rows, none below half that.

    The state is a single fixed-size frequent-items sketch. With 10 / min_share counters, the count
    error is less than 0.27 * min_share of all rows, regardless of ordering or batch boundaries.
    """
    top_k = round(2 / min_share)
    num_counters = round(10 / min_share)
    summary = transactions.filter(F.col("merchant").isNotNull()).agg(
        F.expr(f"approx_top_k(merchant, {top_k}, {num_counters})").alias("top"),
        F.count("*").alias("total"),
    )

    def process_batch(batch: MicroBatch) -> None:
        candidates = batch.rows.select(
            "total", F.inline("top").alias("merchant", "approx_count")
        )
        heavy_hitters = candidates.filter(
            F.col("approx_count") >= F.col("total") * (0.9 * min_share)
        )
        lake.replace(HEAVY_MERCHANTS, heavy_hitters)

    return start_stream(
        lake, "heavy_merchants", summary, process_batch, every, output_mode="complete"
    )


def _to_changelog_entries(bursts: DataFrame, sign: int) -> DataFrame:
    return bursts.withColumn("change", F.lit(sign))


def _compute_net_changes(changelog: DataFrame) -> DataFrame:
    """Sum the changelog entries per burst and return those with a non-zero net change."""
    net_changes = changelog.groupBy(*ACTIVITY_SPAN.names).agg(
        F.sum("change").alias("change")
    )
    return net_changes.filter(F.col("change") != 0)
