"""Builders for small test inputs. All cards, users and password hashes are synthetic."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake import tables
from cardlake.schemas import to_ddl
from cardlake.sources.store import Replace, Store
from cardlake.tables import Table

START = datetime(2025, 1, 1, tzinfo=timezone.utc)


def make_arrow_table(table: Table | str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the schema of a ``Table`` or DDL string. Fields missing from a dict row are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(table if isinstance(table, str) else to_ddl(table.fields))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(table: Table | str, rows: list[dict | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(table, rows))


def make_card(card_id: str | None, set_code: str | None = "aaa", **fields) -> dict:
    """Build a basic card document that is valid for loading."""
    set_fields = {
        "set_code": set_code,
        "set_id": f"set-{set_code}",
        "set_name": "First Set",
        "set_type": "core",
    }
    defaults = {
        "id": card_id,
        "name": f"Card {card_id}",
        "rarity": "common",
        "layout": "normal",
        "type_line": "Relic",
    }
    return defaults | set_fields | fields


def feed(*documents: dict, first_pos: int = 1) -> DataFrame:
    return make_df(
        tables.CARD_FEED,
        [{"feed_pos": pos} | doc for pos, doc in enumerate(documents, first_pos)],
    )


def to_upstream_document(document: dict) -> dict:
    """Rename ``set_code`` to ``set`` to match the upstream JSON schema."""
    return {
        "set" if key == "set_code" else key: value for key, value in document.items()
    }


def make_response(
    response_id: int,
    body: object,
    set_code: str | None = None,
    uri: str = "sets",
    **fields,
) -> dict:
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "response_id": response_id,
        "uri": uri,
        "set_code": set_code,
        "status_code": 200,
        "body": body_text,
    }
    return row | {"fetched_at": START + timedelta(hours=response_id)} | fields


def make_page(
    response_id: int,
    set_code: str,
    uri: str,
    documents: list[dict],
    next_page: str | None = None,
) -> dict:
    body = {
        "has_more": next_page is not None,
        "next_page": next_page,
        "data": [to_upstream_document(doc) for doc in documents],
    }
    return make_response(response_id, body, set_code, uri)


def make_set_entry(code: str, card_count: object, **fields) -> dict:
    entry = {
        "id": f"set-{code}",
        "code": code,
        "name": code.title(),
        "set_type": "core",
        "search_uri": f"{code}/1",
    }
    return (
        entry
        | {
            "icon_svg_uri": f"{code}.svg",
            "released_at": "2020-02-02",
            "card_count": card_count,
        }
        | fields
    )


def make_request(
    request_id: int, user_id: int | None, *entries: tuple, minute: float = 0, **fields
) -> dict:
    row = {
        "request_id": request_id,
        "ts": START + timedelta(minutes=minute),
        "user_id": user_id,
    }
    return row | {"payload": json.dumps({"ids": entries})} | fields


def make_signup(
    request_id: int, username: str | None, password_length: int | None = 8, **fields
) -> dict:
    row = {
        "request_id": request_id,
        "ts": START,
        "username": username,
        "password_length": password_length,
    }
    return row | {"password_hash": f"made-up-hash-{request_id}"} | fields


def make_stored_card(card_id: int, source_id: str, **fields) -> dict:
    return {
        "id": card_id,
        "source_id": source_id,
        "card_set_id": 1,
        "rarity_id": 2,
        "layout_id": 3,
    } | fields


def populate_store(store: Store, table_rows: dict[Table, list]) -> Store:
    store.write(
        *[Replace(table, make_df(table, rows)) for table, rows in table_rows.items()]
    )
    return store


def make_small_warehouse(store: Store) -> Store:
    """Seed the store with set ``aaa``, cards 10 (``x``) and 20 (``y``), and users 1 and 2. User 1 holds two ``x``."""
    return populate_store(
        store,
        {
            tables.LOOKUPS: [
                (1, "set_type", "core"),
                (2, "rarity", "common"),
                (3, "layout", "normal"),
            ],
            tables.SETS: [
                {"id": 1, "source_id": "set-aaa", "shorthand": "aaa", "set_type_id": 1}
            ],
            tables.CARDS: [
                make_stored_card(10, "x", collector_number="007"),
                make_stored_card(20, "y", collector_number="8"),
            ],
            tables.ACCOUNTS: [
                (1, "U1", "first-user", "made-up-1"),
                (2, "U2", "second-user", "made-up-2"),
            ],
            tables.HOLDINGS: [(1, 10, 2)],
        },
    )
