"""Helpers for building small test tables. Row builders supply defaults for omitted columns."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from cartwright.sources.tables import SCHEMAS

# A Monday, six days before daylight saving time starts in the test time zone.
START = datetime(2024, 3, 4)


def ts_at(**offset) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder``. Omitted columns are null; omitted tables are empty."""
    for name, schema_ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.pop(name, []), _arrow_schema(schema_ddl))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def copy_tables(data_dir: str, folder: Path, **filters: pc.Expression) -> str:
    """Copy every input table to ``folder``, applying any row filter given for that table."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet", filters=filters.get(name))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def data_files(folder: str) -> set[Path]:
    """Return the Parquet files under ``folder``. Spark's unique file names reveal rewrites."""
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


def event(event_id, name="view", ts=START, **columns) -> dict:
    defaults = {"user_id": 1, "device_id": 1, "received_ts": ts or START}
    return (
        {"event_id": event_id, "event_name": name, "event_ts": ts} | defaults | columns
    )


def make_shopper(user_id, **columns) -> dict:
    return {"user_id": user_id, "signed_up_ts": START} | columns


def make_shopper_change(change_id, user_id, op="U", ts=START, **columns) -> dict:
    timestamps = {"changed_ts": ts, "received_ts": ts}
    return {"change_id": change_id, "user_id": user_id, "op": op} | timestamps | columns


def revision(order_id, number=1, status="paid", total=10, ts=START, **columns) -> dict:
    """Build a revision row, updated and received at ``ts``, for an order placed at ``START``."""
    defaults = {"user_id": 1, "ordered_ts": START, "updated_ts": ts, "received_ts": ts}
    fields = {
        "order_id": order_id,
        "revision": number,
        "status": status,
        "total": money(total),
    }
    return fields | defaults | columns


def make_order_line(line_id, order_id, product_id, quantity=1, unit_price=1) -> dict:
    amounts = {"quantity": quantity, "unit_price": money(unit_price)}
    return {
        "line_id": line_id,
        "order_id": order_id,
        "product_id": product_id,
    } | amounts


def message(message_id, payload=None, order_id=1, ts=START) -> dict:
    return {
        "message_id": message_id,
        "order_id": order_id,
        "received_ts": ts,
        "payload": payload,
    }


def make_product(product_id, **columns) -> dict:
    return {"product_id": product_id, "sku": f"SK-{product_id}"} | columns


def make_exposure(user_id, arm, experiment="banner", ts=START) -> dict:
    fields = {"experiment": experiment, "arm": arm, "exposed_ts": ts}
    return {"exposure_id": user_id, "user_id": user_id} | fields


def _arrow_schema(schema_ddl: str) -> pa.Schema:
    columns = schema_ddl.replace("TIMESTAMP_NTZ", "TIMESTAMP").replace(":", "")
    columns = re.sub(
        r"STRUCT<(.*)>", r"STRUCT(\1)", re.sub(r"ARRAY<(\w+)>", r"\1[]", columns)
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE declared ({columns})")
        return conn.sql("FROM declared").to_arrow_table().schema
