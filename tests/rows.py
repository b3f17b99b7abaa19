"""Helpers for building test rows and tables. All names, addresses and messages in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources import schemas

NOW = datetime(2026, 3, 10, 20, tzinfo=timezone.utc)
ABSENT = object()

STORES = [
    {
        "store_id": store_id,
        "store_name": f"Shop {store_id}",
        "region": region,
        "city": city,
    }
    | {"province": "Vale", "store_type": store_type, "open_date": date(2020, 1, 1)}
    for store_id, region, city, store_type in [
        ("S01", "North", "Ashby", "Mall"),
        ("S02", "North", "Brøn", "Kiosk"),
        ("S03", "South", "Ashby", "Mall"),
        ("S04", "West", "Calder", "Outlet"),
    ]
]
PRODUCTS = [
    {
        "product_id": product_id,
        "product_name": name,
        "category": category,
        "base_price": Decimal(price),
    }
    for product_id, name, category, price in [
        ("P1", "Cola", "Beverage", "1.50"),
        ("P2", "Cola", "Beverage", "4.00"),
        ("P3", 'Bánh, "fresh"', "Bakery", "4.01"),
        ("P4", "Radio", "Electronics", "250.00"),
        ("P5", "Kite", "Toys", "12.00"),
    ]
]


def at(**offset: float) -> datetime:
    """Return a timestamp offset from ``NOW``, e.g. ``at(minutes=-5)``."""
    return NOW + timedelta(**offset)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def sale(**overrides) -> dict:
    """Build a sales transaction row from default values and ``overrides``."""
    defaults = {
        "event_time": NOW,
        "store_id": "S01",
        "product_id": "P1",
        "category": "Beverage",
        "holiday": 0,
    }
    return defaults | {"units_sold": 1, "unit_price": 2.0, "revenue": 2.0} | overrides


def payload(fields: dict, **overrides) -> str:
    """Serialize ``fields`` to JSON with ``overrides`` applied, omitting keys set to ``ABSENT``."""
    return json.dumps(
        {
            key: value
            for key, value in (fields | overrides).items()
            if value is not ABSENT
        }
    )


def make_message(
    sent: datetime = NOW, arrived: datetime | None = None, **overrides
) -> dict:
    """Build a sales message by applying ``overrides`` to a valid default payload."""
    fields = {
        "timestamp": format_timestamp(sent),
        "store_id": "S01",
        "product_id": "P1",
        "quantity": 2,
        "price": 1.5,
    }
    fields |= {"temperature": 21.5, "weather": "Sunny", "holiday": 0}
    return {
        "partition_id": 0,
        "enqueued_time": arrived or sent,
        "payload": payload(fields, **overrides),
    }


def make_raw_message(text: str | None, arrived: datetime = NOW) -> dict:
    return {"partition_id": 1, "enqueued_time": arrived, "payload": text}


def make_request(endpoint: str, body: str | None = None, **overrides) -> dict:
    return {
        "received_at": NOW,
        "endpoint": endpoint,
        "outcome": "SUCCESS",
        "payload": body,
    } | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Numeric ids default to the 1-based row number, other fields to null."""
    schema = to_arrow_schema(StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table_name]))
    if schema[0].type == pa.int64():
        rows = [
            {schema[0].name: row_number} | row
            for row_number, row in enumerate(rows, start=1)
        ]
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path for use as job input."""
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by ``order_by`` if given."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def column(df: DataFrame, column_name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (the column itself by default)."""
    return [
        row[column_name] for row in collect_records(df, *(order_by or [column_name]))
    ]
