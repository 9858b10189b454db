"""Expressions for hashing, masking and generalizing PII."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.times import parse_iso_date

# Placeholder for masked values.
MASK = "***MASKED***"

# Age bands as (exclusive upper bound, label), the fallback label, and the average year length.
AGE_BANDS = ((26, "18-25"), (36, "26-35"), (51, "36-50"), (66, "51-65"))
LAST_AGE_BAND = "65+"
DAYS_PER_YEAR = 365.25


def hash_card_number(column: str = "cc_num", salt: str = "") -> Column:
    """Return the lowercase hex SHA-256 of salt + card number; null if the card number is null."""
    return F.sha2(F.concat(F.lit(salt), column) if salt else column, 256)


def card_digest(column: str = "cc_num") -> Column:
    """Return `hash_card_number` as 32 raw bytes, halving its size in shuffles and stored state."""
    return F.unhex(hash_card_number(column))


def digest_to_hex(column: str = "card") -> Column:
    """Convert a `card_digest` back to the hex string returned by `hash_card_number`."""
    return F.lower(F.hex(column))


def mask_text(column: str) -> Column:
    """Mask every non-empty line, preserving nulls, empty strings and line breaks.

    Nearly all values are a single line and take a fast path, as matching is cheaper than replacing.
    """
    is_single_line = F.col(column).rlike(r"\A.++\z")
    return F.when(is_single_line, MASK).otherwise(F.regexp_replace(column, ".+", MASK))


def age_group(column: str = "dob", as_of: date | None = None) -> Column:
    """Return the cardholder's age band. Minors fall in the first band, unknown ages in the last."""
    reference_date = (
        F.current_date() if as_of is None else F.lit(as_of.isoformat()).cast("date")
    )
    age_years = F.datediff(reference_date, parse_iso_date(column)) / DAYS_PER_YEAR
    band_index = sum(
        (age_years >= upper_bound).cast("int") for upper_bound, _ in AGE_BANDS
    )
    labels = F.lit([label for _, label in AGE_BANDS])
    return F.coalesce(F.get(labels, band_index), F.lit(LAST_AGE_BAND))
