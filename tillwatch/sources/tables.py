"""Table definitions for the Bronze, Silver and Gold layers."""

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.schemas import ARRIVAL, INT, LONG, STRING, make_schema

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Table:
    """A table definition: data columns (`schema`) followed by any metadata columns (`bookkeeping`)."""

    layer: str
    name: str
    schema: StructType
    bookkeeping: StructType = field(default_factory=StructType)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> StructType:
        return make_schema(self.schema, self.bookkeeping)


BRONZE_TRANSACTIONS = Table("bronze", "transactions", schemas.TRANSACTION, ARRIVAL)
BRONZE_MERCHANT_UPDATES = Table(
    "bronze",
    "merchant_updates",
    schemas.MERCHANT_UPDATE,
    make_schema(msg_offset=LONG, record_index=INT, batch_id=LONG),
)
SILVER_TRANSACTIONS = Table("silver", "transactions_enriched", schemas.SILVER, ARRIVAL)
INGEST_TABLES = (BRONZE_TRANSACTIONS, BRONZE_MERCHANT_UPDATES, SILVER_TRANSACTIONS)

FACT_TRANSACTIONS = Table("gold", "fact_transactions", schemas.FACT_TRANSACTION)
DIM_CUSTOMERS = Table("gold", "dim_customers", schemas.DIM_CUSTOMER)
DIM_MERCHANTS = Table(
    "gold",
    "dim_merchants",
    schemas.DIM_MERCHANT,
    make_schema(event_timestamp=STRING, transaction_id=STRING),
)
DIM_TIME = Table("gold", "dim_time", schemas.DIM_TIME)
GOLD_TABLES = (FACT_TRANSACTIONS, DIM_CUSTOMERS, DIM_MERCHANTS, DIM_TIME)
