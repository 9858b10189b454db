"""Streams that consume the merchant feed: upserts, live scoring and blacklist lookback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.personal import card_digest
from tillwatch.functions.times import DAY, event_time
from tillwatch.operators.ingest import decode_merchant_updates, decode_transactions
from tillwatch.operators.joins import semi_join
from tillwatch.operators.merchants import (
    get_blacklist_events,
    classify_changes,
    latest_merchants,
    find_sales_before_blacklisting,
    filter_relevant_updates,
)
from tillwatch.operators.silver import score_at_arrival
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import (
    ARRIVAL,
    BOOLEAN,
    BINARY,
    DOUBLE,
    INT,
    LONG,
    MERCHANT_UPDATE,
    STRING,
    TIMESTAMP,
    make_schema,
)
from tillwatch.session import cached, truncate_lineage
from tillwatch.sources.lake import LOAD_ID_COLUMN, Lake, collect_load_ids
from tillwatch.sources.tables import BRONZE_MERCHANT_UPDATES, Table
from tillwatch.streaming.runner import (
    MicroBatch,
    union_topics,
    split_topics,
    start_stream,
)
from tillwatch.streaming.state import read_prior_rows_in_time_range

CURRENT_MERCHANTS = Table("silver", "current_merchants", MERCHANT_UPDATE)
_CURRENT_MERCHANT_LOADS = 16

MERCHANT_FEED_STATE = Table("state", "seen_feed", BRONZE_MERCHANT_UPDATES.stored_schema)
LIVE_SCORES = Table(
    "monitors",
    "live_scores",
    make_schema(
        ARRIVAL,
        transaction_id=STRING,
        merchant=STRING,
        risk_score=INT,
        is_blacklisted=BOOLEAN,
        last_updated=STRING,
        txn_count_in_batch=INT,
        risk_score_computed=INT,
        fraud_flag=BOOLEAN,
    ),
    make_schema(card=BINARY, amt=DOUBLE),
)

SALES_STATE = Table(
    "state",
    "seen_sales",
    make_schema(
        msg_offset=LONG,
        transaction_id=STRING,
        merchant=STRING,
        event_time=TIMESTAMP,
        amt=DOUBLE,
    ),
    make_schema(second=LONG),
)
BLACKLIST_NOTICES_STATE = Table(
    "state", "seen_notices", make_schema(merchant=STRING, blacklisted_at=TIMESTAMP)
)
RECALLS = Table(
    "monitors", "recalls", make_schema(SALES_STATE.schema, blacklisted_at=TIMESTAMP)
)


def upsert_merchants(lake: Lake, updates: DataFrame) -> None:
    """Upsert feed records into the current merchants table, never overwriting a newer version.

    The initial write is hash-bucketed into several loads, so only changed loads need rewriting.
    """
    key_cols = ["merchant"]
    latest_updates = latest_merchants(updates)
    if not lake.loads(CURRENT_MERCHANTS):
        bucket = F.pmod(F.xxhash64("merchant"), _CURRENT_MERCHANT_LOADS)
        lake.merge(CURRENT_MERCHANTS, latest_updates, key_cols, group=bucket)
        return
    with cached(latest_updates):
        existing = semi_join(lake.read(CURRENT_MERCHANTS), latest_updates, key_cols)
        classified = classify_changes(
            existing, latest_merchants(existing.unionByName(latest_updates))
        )
        changes = classified.filter(F.col("change_type") != "unchanged").drop(
            "change_type"
        )
        lake.merge(CURRENT_MERCHANTS, changes, key_cols, top_up=True)


def stream_merchant_upsert(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of merchant messages into the current merchants table."""

    def process_batch(batch: MicroBatch) -> None:
        upsert_merchants(lake, decode_merchant_updates(batch.rows))

    return start_stream(lake, "merchant_upsert", messages, process_batch, every)


def stream_live_scores(
    transactions: DataFrame,
    merchants: DataFrame,
    history: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Score transactions against the merchant `history` and updates as of their arrival batch.

    A backlog therefore gets the same scores as if it had been processed on time. A row is rescored
    only if more messages arrive for the same or an earlier arrival batch.
    """
    initial_merchants = truncate_lineage(latest_merchants(history))

    def score_sales(sales: DataFrame) -> DataFrame:
        feed = lake.read(MERCHANT_FEED_STATE).unionByName(
            initial_merchants, allowMissingColumns=True
        )
        keyed_sales = sales.withColumn("cc_num", F.col("card"))
        return score_at_arrival(
            keyed_sales, filter_relevant_updates(sales, feed), rules
        ).drop("cc_num")

    def rescore_affected_batches(batch: MicroBatch) -> None:
        is_affected = F.col("batch_id") >= F.lit(
            batch.rows.agg(F.min("batch_id")).first()[0]
        )
        if batch.earlier(LIVE_SCORES).filter(is_affected).isEmpty():
            return
        score_struct = F.struct(*LIVE_SCORES.columns)
        stored = batch.so_far(LIVE_SCORES).withColumn("old", score_struct)
        with cached(
            score_sales(stored.filter(is_affected)).select(*stored.columns)
        ) as rescored:
            stale_load_ids = collect_load_ids(
                rescored.filter(F.col("old") != score_struct)
            )
            rows = rescored.unionByName(stored.filter(~is_affected))
            lake.rewrite(
                LIVE_SCORES,
                rows.filter(F.col(LOAD_ID_COLUMN).isin(stale_load_ids)),
                stale_load_ids,
            )

    def process_batch(batch: MicroBatch) -> None:
        transaction_messages, merchant_messages = split_topics(batch.rows)
        batch.append(MERCHANT_FEED_STATE, decode_merchant_updates(merchant_messages))
        input_cols = [
            *ARRIVAL.names,
            "transaction_id",
            card_digest().alias("card"),
            "merchant",
            "amt",
        ]
        with cached(
            decode_transactions(transaction_messages).select(*input_cols)
        ) as decoded:
            batch.append(LIVE_SCORES, score_sales(decoded))
        if batch.epoch:
            rescore_affected_batches(batch)

    return start_stream(
        lake, "live_scores", union_topics(transactions, merchants), process_batch, every
    )


def stream_blacklist_lookback(
    transactions: DataFrame,
    merchants: DataFrame,
    lake: Lake,
    lookback_seconds: int = DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Record sales made within `lookback_seconds` before their merchant was blacklisted.

    Sales and blacklist notices may arrive in either order. Each micro-batch evaluates its own
    sales and re-evaluates the stored sales affected by its notices.
    """

    def process_batch(batch: MicroBatch) -> None:
        transaction_messages, merchant_messages = split_topics(batch.rows)
        timestamped_sales = (
            decode_transactions(transaction_messages)
            .withColumn("event_time", event_time())
            .withColumn("second", F.unix_seconds("event_time"))
            .dropna(subset=["merchant", "event_time"])
        )
        new_sales = batch.append(SALES_STATE, timestamped_sales)
        notices = get_blacklist_events(decode_merchant_updates(merchant_messages))
        notices = batch.append(BLACKLIST_NOTICES_STATE, notices)
        notices = notices.withColumn("second", F.unix_seconds("blacklisted_at"))
        affected_sales = read_prior_rows_in_time_range(
            batch, SALES_STATE, notices, "merchant", lookback_seconds
        )
        candidates = new_sales.unionByName(affected_sales)
        min_event_time = F.timestamp_seconds(
            F.lit(candidates.agg(F.min("second")).first()[0])
        )
        later_notices = lake.read(BLACKLIST_NOTICES_STATE).filter(
            F.col("blacklisted_at") >= min_event_time
        )
        relevant_notices = semi_join(later_notices, candidates, ["merchant"])
        recalls = find_sales_before_blacklisting(
            candidates, relevant_notices, lookback_seconds
        )
        lake.merge(RECALLS, recalls.drop("second"), ["msg_offset"], top_up=True)

    source = union_topics(transactions, merchants)
    return start_stream(lake, "blacklist_lookback", source, process_batch, every)
