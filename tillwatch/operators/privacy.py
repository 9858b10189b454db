"""PII masking and re-identification risk metrics.

Silver is pseudonymous, not anonymous: it retains city, zip, job and home coordinates, and an
unsalted card number hash can be reversed by brute force.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.personal import age_group, hash_card_number, mask_text
from tillwatch.operators.joins import join_lookup
from tillwatch.schemas import TRANSACTION

# Silver masks the PII columns. External exports also mask the address and drop the home location.
PII_COLUMNS = ("customer_first_name", "customer_last_name", "street", "dob")
ADDRESS_COLUMNS = ("city", "state", "zip")
HOME_LOCATION_COLUMNS = ("lat", "long", "city_pop")


def add_age_group(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add `age_group`. Must run before `mask_pii`, because it reads `dob`."""
    return rows.withColumn("age_group", age_group("dob", as_of))


def hash_card(rows: DataFrame, salt: str = "") -> DataFrame:
    """Replace `cc_num` with `cc_num_hash`, preserving column order."""
    return rows.withColumn(
        "cc_num", hash_card_number("cc_num", salt)
    ).withColumnRenamed("cc_num", "cc_num_hash")


def mask_pii(rows: DataFrame, columns: Sequence[str] = PII_COLUMNS) -> DataFrame:
    """Mask the text in `columns`."""
    return rows.withColumns({name: mask_text(name) for name in columns})


def masked_for_sharing(
    transactions: DataFrame, salt: str, as_of: date | None = None
) -> DataFrame:
    """Salt and hash the card number, mask name, address and birth date, and drop home location."""
    if not salt:
        raise ValueError("An export for sharing needs a salt.")
    return (
        transactions.select(*TRANSACTION.names)
        .drop(*HOME_LOCATION_COLUMNS)
        .transform(add_age_group, as_of)
        .transform(mask_pii, PII_COLUMNS + ADDRESS_COLUMNS)
        .transform(hash_card, salt)
    )


def reidentification_risk(
    rows: DataFrame,
    quasi_identifiers: Sequence[str] = ("gender", "zip", "age_group"),
    card: str = "cc_num_hash",
) -> DataFrame:
    """Count groups, cards and transactions for each k-anonymity group size.

    A group is the set of cards with identical `quasi_identifiers`. A `group_size` of 1 means that
    they uniquely identify a card.
    """
    members = (
        rows.dropna(subset=[card])
        .groupBy(*quasi_identifiers, card)
        .count()
        .select(F.struct(*quasi_identifiers).alias("crowd"), card, "count")
    )
    group_sizes = members.groupBy("crowd").agg(F.count("*").alias("group_size"))
    group_counts = group_sizes.groupBy("group_size").agg(
        F.count("*").alias("group_count")
    )
    card_counts = (
        join_lookup(members, group_sizes, ["crowd"])
        .groupBy("group_size")
        .agg(
            F.count_distinct(card).alias("card_count"),
            F.sum("count").alias("txn_count"),
        )
    )
    return group_counts.join(card_counts, "group_size")
