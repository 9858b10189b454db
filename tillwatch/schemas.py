"""Schemas for all input and output records."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(26, 6)
MONEY_TOTAL = DecimalType(38, 6)


def make_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def rename_fields(schema: StructType, mapping: dict[str, str]) -> StructType:
    """Return a new schema with fields renamed according to `mapping`, preserving field order."""
    return make_schema(
        **{mapping.get(field.name, field.name): field.dataType for field in schema}
    )


# Storage schema for a monetary total; see `functions.numbers.Money`.
AMOUNT = make_schema(amount=MONEY_TOTAL, amount_rest=DOUBLE)

TRANSACTION = make_schema(
    transaction_id=STRING,
    event_timestamp=STRING,
    cc_num=STRING,
    merchant=STRING,
    category=STRING,
    amt=DOUBLE,
    customer_first_name=STRING,
    customer_last_name=STRING,
    gender=STRING,
    street=STRING,
    city=STRING,
    state=STRING,
    zip=STRING,
    lat=DOUBLE,
    long=DOUBLE,
    city_pop=INT,
    job=STRING,
    dob=STRING,
    merch_lat=DOUBLE,
    merch_long=DOUBLE,
    is_fraud=INT,
)

# Maps raw CSV export headers to transaction column names.
EXPORT_HEADER_NAMES = {
    "trans_num": "transaction_id",
    "trans_date_trans_time": "event_timestamp",
    "first": "customer_first_name",
    "last": "customer_last_name",
}
RAW_EXPORT = rename_fields(
    TRANSACTION, {column: header for header, column in EXPORT_HEADER_NAMES.items()}
)

MERCHANT_RISK = make_schema(
    risk_score=INT,
    is_blacklisted=BOOLEAN,
    last_flagged_date=STRING,
    compliance_status=STRING,
    last_updated=STRING,
)
MERCHANT_UPDATE = make_schema(make_schema(merchant=STRING), MERCHANT_RISK)
OPTIONAL_MERCHANT_FIELDS = ("last_flagged_date",)

SIGNALS = make_schema(
    high_amount_flag=INT,
    high_velocity_flag=INT,
    high_risk_merchant_flag=INT,
    blacklisted_merchant_flag=INT,
)

SILVER = make_schema(
    rename_fields(TRANSACTION, {"cc_num": "cc_num_hash"}),
    MERCHANT_RISK,
    make_schema(txn_count_in_batch=INT),
    SIGNALS,
    risk_score_computed=INT,
    age_group=STRING,
    fraud_flag=BOOLEAN,
)

FACT_TRANSACTION = make_schema(
    make_schema(
        transaction_id=STRING,
        event_timestamp=STRING,
        customer_id=STRING,
        merchant_id=STRING,
        amt=DOUBLE,
        is_fraud=INT,
        fraud_flag=BOOLEAN,
        risk_score_computed=INT,
    ),
    SIGNALS,
)
DIM_CUSTOMER = make_schema(
    customer_id=STRING,
    customer_first_name=STRING,
    customer_last_name=STRING,
    gender=STRING,
    state=STRING,
    city=STRING,
    zip=STRING,
    job=STRING,
    age_group=STRING,
)
DIM_MERCHANT = make_schema(
    merchant_id=STRING,
    merchant_category=STRING,
    risk_score=INT,
    is_blacklisted=BOOLEAN,
    compliance_status=STRING,
)
DIM_TIME = make_schema(
    event_timestamp=STRING,
    date=DATE,
    hour_of_day=INT,
    day_of_week=INT,
    is_weekend=BOOLEAN,
    time_period=STRING,
)

# Ingestion metadata: the row's topic offset and arrival batch ID.
ARRIVAL = make_schema(msg_offset=LONG, batch_id=LONG)
INITIAL_BATCH_ID = -(2**63) + 1
MESSAGE = make_schema(ARRIVAL, msg_key=STRING, msg_value=STRING)
TEXT_FILE = make_schema(file_path=STRING, file_text=STRING)
