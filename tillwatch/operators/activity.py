"""Event-time and location signals from card activity that supplement the detector's signals."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.geo import (
    distance_from_home_km,
    haversine_km,
    is_valid_coordinate,
)
from tillwatch.functions.numbers import Money, as_flag, zero_if_null
from tillwatch.functions.personal import card_digest, hash_card_number, digest_to_hex
from tillwatch.functions.rows import evaluate_once
from tillwatch.functions.times import DAY, HOUR, QUARTER_HOUR, event_time
from tillwatch.operators.joins import as_of_join
from tillwatch.operators.timelines import add_range_totals
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import AMOUNT, INITIAL_BATCH_ID, BINARY, LONG, make_schema

TRAILING_SECONDS = {"1h": HOUR, "24h": DAY}

# A slot is a clock-aligned 15-minute window. Its length is also the maximum gap within a burst.
SLOT_SECONDS = QUARTER_HOUR
WINDOW_SECONDS = HOUR

TOTALS = make_schema(make_schema(txn_count=LONG), AMOUNT)

# Schema for an interval of one card's activity (a slot or a burst). `card` is the card digest.
ACTIVITY_SPAN = make_schema(
    make_schema(card=BINARY, first_second=LONG, last_second=LONG), TOTALS
)


def compute_distance_signal(
    transactions: DataFrame, threshold_km: float = 100.0
) -> DataFrame:
    """Compute each purchase's distance from the cardholder's home, flagged above `threshold_km`."""
    distances = transactions.select(
        "transaction_id",
        hash_card_number().alias("cc_num_hash"),
        "merchant",
        distance_from_home_km().alias("distance_km"),
    )
    return distances.withColumn(
        "far_from_home_flag", as_flag(F.col("distance_km") > threshold_km)
    )


def detect_impossible_travel(
    transactions: DataFrame, max_kmh: float = 900.0, min_km: float = 100.0
) -> DataFrame:
    """Return purchases that imply impossible travel from the previous one, a sign of card cloning.

    Each card's purchases with valid coordinates are ordered by time, with ties within a second
    broken by latitude, then longitude. Travel within the same second has infinite speed. Distances
    up to `min_km` are ignored as location noise.
    """
    coord_cols = ["merch_lat", "merch_long"]
    events = _prepare_card_events(transactions).filter(
        is_valid_coordinate(*map(F.col, coord_cols))
    )
    events = events.select("transaction_id", "cc_num", "second", *coord_cols).distinct()
    prior_events = events.select(
        "cc_num",
        (F.col("second") + 1).alias("second"),
        F.struct("second", *coord_cols).alias("last"),
    )
    same_second_window = Window.partitionBy("cc_num", "second").orderBy(
        *coord_cols, "transaction_id"
    )
    previous = F.coalesce(
        F.lag(F.struct("second", *coord_cols)).over(same_second_window), "last"
    )
    joined = as_of_join(
        events, prior_events, "cc_num", "second", "last", block_size=DAY
    )
    distance = haversine_km(
        *(F.col("last")[name] for name in coord_cols), *map(F.col, coord_cols)
    )
    speed = F.try_divide(distance * HOUR, F.col("second") - F.col("last.second"))
    trips = joined.withColumn("last", previous).select(
        "transaction_id",
        hash_card_number().alias("cc_num_hash"),
        F.timestamp_seconds("last.second").alias("previous_time"),
        F.timestamp_seconds("second").alias("event_time"),
        distance.alias("distance_km"),
        F.coalesce(speed, F.lit(math.inf)).alias("speed_kmh"),
    )
    return trips.filter(
        (F.col("distance_km") > min_km) & (F.col("speed_kmh") > max_kmh)
    )


def compute_rolling_velocity(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the card's trailing 1-hour and 24-hour count and spend for each transaction.

    Each trailing total is the difference of two running totals. This takes linear time, whereas a
    sliding frame would recompute every window. The few amounts too large for a decimal would lose
    precision in a running total, so they are collected into an array and summed separately.
    """
    is_overflow = F.abs("amount_rest") >= 1

    def build_trailing_totals(window: WindowSpec) -> dict[str, Column]:
        def sum_trailing(value: Column | str, seconds: int) -> Column:
            return _running_total(value, window, 0) - _running_total(
                value, window, -seconds
            )

        def sum_trailing_remainder(seconds: int) -> Column:
            overflows = F.collect_list(
                F.when(is_overflow, F.struct("second", "amount_rest"))
            ).over(window)
            recent_overflows = F.filter(
                overflows, lambda x: x["second"] > F.col("second") - seconds
            )
            residual = sum_trailing(F.when(~is_overflow, F.col("amount_rest")), seconds)
            return F.aggregate(
                recent_overflows, residual, lambda acc, x: acc + x["amount_rest"]
            )

        totals = {}
        for name, seconds in TRAILING_SECONDS.items():
            spend = Money(
                sum_trailing("amount", seconds), sum_trailing_remainder(seconds)
            )
            totals[f"txn_count_{name}"] = sum_trailing("txn_count", seconds)
            totals[f"amount_{name}"] = spend.as_double()
        return totals

    events = _prepare_card_events(transactions).select(
        "transaction_id", "cc_num", "second", *totals_delta_columns()
    )
    lookback = max(TRAILING_SECONDS.values())
    with_totals = add_range_totals(
        events, "cc_num", "second", TOTALS.names, build_trailing_totals, lookback
    )
    return with_totals.select(
        "transaction_id",
        hash_card_number().alias("cc_num_hash"),
        F.timestamp_seconds("second").alias("event_time"),
        *(
            f"{metric}_{name}"
            for name in TRAILING_SECONDS
            for metric in ("txn_count", "amount")
        ),
        as_flag(F.col("txn_count_1h") >= rules.high_velocity_from).alias(
            "high_velocity_flag"
        ),
    )


def aggregate_card_slots(transactions: DataFrame) -> DataFrame:
    """Aggregate each card's activity into 15-minute slots with the `ACTIVITY_SPAN` schema.

    A card has at most 96 slots a day regardless of volume, so sorting them per card is safe.
    """
    return (
        _prepare_card_events(transactions)
        .groupBy("cc_num", F.floor(F.col("second") / SLOT_SECONDS))
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("txn_count"),
            *Money.of().total().columns(),
        )
        .withColumn("card", card_digest())
        .select(*ACTIVITY_SPAN.names)
    )


def find_high_velocity_windows(
    new_slots: DataFrame, prior_slots: DataFrame, min_txns: int
) -> DataFrame:
    """Return each card's sliding 1-hour windows with a new slot and at least `min_txns` transactions.

    `prior_slots` holds the slots from earlier deliveries that are within an hour of `new_slots`.
    Slots are sorted per card, and each window is aggregated at its first slot. This evaluates
    windows one at a time, whereas grouping by window would hold up to four per slot in memory.
    """
    card_window = Window.partitionBy("card").orderBy("slot_start")

    def aggregate_window(offset_seconds: int) -> Column:
        frame = card_window.rangeBetween(
            Window.currentRow, WINDOW_SECONDS - offset_seconds - 1
        )
        return F.struct(
            (F.col("slot_start") - offset_seconds).alias("start"),
            *(
                zero_if_null(F.sum(name).over(frame)).alias(name)
                for name in TOTALS.names
            ),
            F.bool_or("fresh").over(frame).alias("fresh"),
        )

    slots = new_slots.withColumn("fresh", F.lit(True)).union(
        prior_slots.withColumn("fresh", F.lit(False))
    )
    windows = F.array(*map(aggregate_window, range(0, WINDOW_SECONDS, SLOT_SECONDS)))
    return (
        slots.withColumn(
            "slot_start", F.floor(F.col("first_second") / SLOT_SECONDS) * SLOT_SECONDS
        )
        .withColumns(
            {"windows": windows, "previous_slot": F.lag("slot_start").over(card_window)}
        )
        .select("card", "previous_slot", F.inline("windows"))
        .filter(
            F.col("previous_slot").isNull() | (F.col("previous_slot") < F.col("start"))
        )
        .filter(F.col("fresh") & (F.col("txn_count") >= min_txns))
        .select(
            digest_to_hex().alias("cc_num_hash"),
            F.timestamp_seconds("start").alias("window_start"),
            F.timestamp_seconds(F.col("start") + WINDOW_SECONDS).alias("window_end"),
            "txn_count",
            Money.named().as_double().alias("total_amount"),
        )
    )


def merge_bursts(spans: DataFrame) -> DataFrame:
    """Sessionize each card's slots and existing bursts, merging those at most 15 minutes apart."""
    card_window = Window.partitionBy("card").orderBy("first_second", "last_second")
    max_prior_end = F.max("last_second").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_burst = as_flag(F.col("first_second") - max_prior_end > SLOT_SECONDS)
    return (
        spans.withColumn("burst", F.sum(starts_burst).over(card_window))
        .groupBy("card", "burst")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            *totals_agg_columns(),
        )
        .drop("burst")
    )


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep rows with an id, a card and a positive amount, replacing `cc_num` with a `card` digest."""
    complete_rows = transactions.select(
        "transaction_id", "cc_num", "batch_id", "amt"
    ).dropna()
    return (
        complete_rows.filter(F.col("amt") > 0)
        .withColumn("card", card_digest())
        .drop("cc_num")
    )


def spend_spikes(
    purchases: DataFrame, history: DataFrame, min_history: int = 5, factor: int = 8
) -> DataFrame:
    """Return purchases above `factor` times their card's mean amount in earlier batches.

    `purchases` is the output of `filter_purchases`. `history` has `card` and `TOTALS` columns that
    sum to the activity preceding all of these batches. Its rows seed each card's running totals.
    """
    seed_rows = history.withColumn("batch_id", F.lit(INITIAL_BATCH_ID))
    timeline = purchases.select("*", *totals_delta_columns()).unionByName(
        seed_rows, allowMissingColumns=True
    )

    def build_prior_totals(window: WindowSpec) -> dict[str, Column]:
        return {
            f"prior_{name}": _running_total(name, window, -1) for name in TOTALS.names
        }

    prior_count = F.col("prior_txn_count")
    prior_amount = Money.named("prior_amount")
    excess = Money.named() * prior_count + prior_amount * -factor
    return (
        add_range_totals(timeline, "card", "batch_id", TOTALS.names, build_prior_totals)
        .filter((prior_count >= min_history) & (excess.as_double() > 0))
        .withColumns(
            {
                "prior_count": prior_count,
                "prior_mean": prior_amount.as_double() / prior_count,
            }
        )
        .select(*purchases.columns, "prior_count", "prior_mean")
    )


def totals_delta_columns(sign: int = 1) -> list[Column]:
    """Return one transaction's contribution to `TOTALS`. A `sign` of -1 retracts it."""
    return [
        F.lit(sign).cast("long").alias("txn_count"),
        *Money.of(F.col("amt") * sign).columns(),
    ]


def totals_agg_columns() -> list[Column]:
    """Return aggregate expressions that sum the `TOTALS` columns."""
    return [zero_if_null(F.sum(name)).alias(name) for name in TOTALS.names]


def _running_total(value: Column | str, window: WindowSpec, offset: int) -> Column:
    return zero_if_null(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset))
    )


def _prepare_card_events(transactions: DataFrame) -> DataFrame:
    """Add the event time as an epoch `second` and drop rows missing an id, card or event time."""
    events = transactions.withColumn(
        "second", evaluate_once(F.unix_seconds(event_time()))
    )
    return events.dropna(subset=["transaction_id", "cc_num", "second"])
