"""Name normalization for matching spelling variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(column: str) -> Column:
    """Trim and lowercase a non-null name, and normalize it to Unicode NFC.

    Spark has no Unicode normalization function, but it bundles ICU for its collations.
    """
    cleaned_name = F.lower(F.trim(column))
    compatibility_form = F.lit(False)
    return F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        cleaned_name,
        compatibility_form,
    )
