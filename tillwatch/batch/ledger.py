"""Tracks which Silver loads have been applied to Gold. An empty ledger forces a full refresh."""

from collections.abc import Mapping

from tillwatch.schemas import STRING, make_schema
from tillwatch.session import create_literal_df
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Table

APPLIED_LOADS = Table(
    "ops", "gold_applied_loads", make_schema(silver_load=STRING, version=STRING)
)


def read_applied_loads(lake: Lake) -> dict[str, str]:
    """Map each Silver load applied to Gold to its `Lake.versions` entry when it was applied."""
    return dict(lake.read(APPLIED_LOADS).collect()) if lake.loads(APPLIED_LOADS) else {}


def record_applied(lake: Lake, versions: Mapping[str, str]) -> None:
    """Overwrite the ledger with the given load versions."""
    ledger_df = create_literal_df(lake.spark, APPLIED_LOADS.schema, versions.items())
    lake.replace(APPLIED_LOADS, ledger_df.coalesce(1))


def clear_applied_loads(lake: Lake) -> None:
    """Clear the ledger before a change that cannot be applied to Gold incrementally."""
    if lake.loads(APPLIED_LOADS):
        record_applied(lake, {})
