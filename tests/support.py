"""Helpers for building small test inputs and comparing results."""

import csv
import io
import json
import math
import re
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.schemas import (
    DOUBLE,
    INT,
    LONG,
    MERCHANT_UPDATE,
    MESSAGE,
    RAW_EXPORT,
    TEXT_FILE,
    TRANSACTION,
    make_schema,
)

HISTORY_SCHEMA = make_schema(TRANSACTION, batch_id=LONG)
DATASET_SCHEMAS = {
    "card_transactions": HISTORY_SCHEMA,
    "merchant_updates": MERCHANT_UPDATE,
    "txn_messages": MESSAGE,
    "merchant_messages": MESSAGE,
    "export_files": TEXT_FILE,
    "merchant_files": TEXT_FILE,
}


def make_transaction(**overrides):
    """Build a typical transaction with optional overrides. The card and holder are synthetic."""
    return {
        "transaction_id": "t1",
        "event_timestamp": "2024-01-10 12:00:00",
        "cc_num": "4000000000000001",
        "merchant": "Corner Shop",
        "category": "groceries",
        "amt": 10.0,
        "customer_first_name": "Ann",
        "customer_last_name": "Example",
        "gender": "F",
        "street": "1 Test Lane",
        "city": "Sampleton",
        "state": "XA",
        "zip": "00501",
        "lat": 40.0,
        "long": -75.0,
        "city_pop": 1000,
        "job": "Tester",
        "dob": "1980-05-05",
        "merch_lat": 40.1,
        "merch_long": -75.1,
        "is_fraud": 0,
        "batch_id": 1,
    } | overrides


def make_merchant_record(**overrides):
    """Build a low-risk merchant feed record with optional overrides."""
    return {
        "merchant": "Corner Shop",
        "risk_score": 10,
        "is_blacklisted": False,
        "last_flagged_date": None,
        "compliance_status": "clear",
        "last_updated": "2024-01-01T00:00:00",
    } | overrides


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing keys with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    )


def make_messages(payloads, batch_id=1, first_offset=0):
    """Build one batch of messages. Dicts and lists are JSON-encoded; strings are used as is."""
    texts = [
        json.dumps(value) if isinstance(value, dict | list) else value
        for value in payloads
    ]
    return [
        {"msg_offset": offset, "batch_id": batch_id, "msg_value": text}
        for offset, text in enumerate(texts, first_offset)
    ]


def write_dataset(data_dir, **tables):
    """Append rows to the given tables in `data_dir`, leaving other existing tables unchanged."""
    for name, schema in DATASET_SCHEMAS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                list(tables.get(name, [])), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def read_table(data_dir, name):
    """Read a dataset table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_exported_transactions(data_dir):
    """Parse a dataset's CSV exports with Python's `csv` module, adding `split` and `batch_id`."""
    records = []
    for batch_id, file in enumerate(read_table(data_dir, "export_files")):
        for raw in csv.DictReader(io.StringIO(file["file_text"], newline="")):
            parsed = (
                _parse_value(raw.get(field.name), field.dataType)
                for field in RAW_EXPORT
            )
            metadata = {"split": file["file_path"].split("/")[0], "batch_id": batch_id}
            records.append(dict(zip(TRANSACTION.names, parsed, strict=True)) | metadata)
    return records


def unpack_files(files, output_dir):
    """Write each row of a file archive table to a file under `output_dir`."""
    for file in files:
        path = Path(output_dir, file["file_path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    return str(output_dir)


def to_transaction_tuples(records):
    """Convert dictionaries to tuples of the transaction columns, in schema order."""
    return [tuple(row[name] for name in TRANSACTION.names) for row in records]


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables of a dataset."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def values(df, *columns):
    """Collect rows as tuples, or as scalars for a single column, preserving row order."""
    selected_df = df.select(*columns) if columns else df
    rows = _to_tuples(selected_df.toArrow())
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def assert_same_table(actual, expected):
    """Assert two DataFrames or Arrow tables match in columns, types and rows, in any row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert two lists of tuples are equal, ignoring order and floating-point rounding errors."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert all(
            _is_close(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"


def new_session_with_config(spark, config):
    """Create a new session in the same Spark application with the given config overrides."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


@contextmanager
def side_by_side(request, run, arguments):
    """Call `run` concurrently for each selected test case using the fixture; yield the futures.

    A single job on tiny data leaves most cores idle. `arguments` maps a case's parameters to the
    arguments of `run`. The first case runs alone because PySpark initializes lazily on first use.
    """
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module and request.fixturename in item.fixturenames:
            futures[item] = pool.submit(run, *arguments(**item.callspec.params))
            wait(list(futures.values())[:1])
    yield futures
    pool.shutdown(cancel_futures=True)


def _parse_value(text, data_type):
    if data_type == INT:
        is_int32 = (
            re.fullmatch(r"\s*[+-]?\d+\s*", text or "")
            and -(2**31) <= int(text) < 2**31
        )
        return int(text) if is_int32 else None
    if data_type == DOUBLE:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except (TypeError, ValueError):
            return None
    return text or None


def _get_column_types(table):
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(data_type):
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _to_tuples(table):
    columns = (
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    )
    return list(zip(*columns, strict=True))


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
