"""Definitions of tables shared across jobs. Job-specific tables are declared with their job."""

from dataclasses import dataclass

from cardlake.schemas import BULK_DOCUMENT_FIELDS, Fields, text


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, file format and partition columns."""

    name: str
    fields: Fields
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()


# Raw input tables.

CARD_FEED = Table("card_feed", BULK_DOCUMENT_FIELDS)

API_RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        **text("uri", "set_code"),
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
)

COLLECTION_REQUESTS = Table(
    "collection_requests",
    {
        "request_id": "bigint",
        "ts": "timestamp",
        "user_id": "bigint",
        "payload": "string",
    },
)

# The most recent months of the collection request log, and support's later verdicts on some accounts.
RECENT_REQUESTS = Table("recent_requests", COLLECTION_REQUESTS.fields)
ACCOUNT_REVIEWS = Table("account_reviews", {"user_id": "bigint", "verdict": "string"})

ACCOUNT_REQUESTS = Table(
    "account_requests",
    {
        "request_id": "bigint",
        "ts": "timestamp",
        "username": "string",
        "password_length": "int",
        "password_hash": "string",
    },
)

# Catalog tables.

LOOKUP_KINDS = ("set_type", "rarity", "layout", "card_type")

LOOKUPS = Table("db_lookups", {"id": "bigint", **text("kind", "name")})

SETS = Table(
    "db_sets",
    {
        "id": "bigint",
        **text("source_id", "shorthand", "name", "search_uri"),
        "set_type_id": "bigint",
        "icon": "string",
        "release_date": "date",
    },
)

# Non-key attribute columns of a stored card.
CARD_CONTENT = {
    **text("name", "mana_cost", "text", "flavor", "artist", "collector_number"),
    **text("power", "toughness", "loyalty"),
    "converted_cost": "double",
    **text("oracle_id", "image"),
}

CARDS = Table(
    "db_cards",
    {
        "id": "bigint",
        "source_id": "string",
        **CARD_CONTENT,
        "card_set_id": "bigint",
        "rarity_id": "bigint",
        "layout_id": "bigint",
    },
)

FACES = Table(
    "db_faces",
    {
        "card_id": "bigint",
        **text("object", "name", "mana_cost", "oracle_text"),
        "converted_cost": "double",
        **text("flavor_text", "loyalty", "oracle_id", "power", "toughness", "image"),
        "face_index": "int",
    },
)

LINKS = Table(
    "db_links", {"card_id": "bigint", **text("object", "component", "related_card")}
)

TYPE_LINES = Table(
    "db_type_lines", {"card_id": "bigint", "type_id": "bigint", "type_order": "int"}
)

# User account and holdings tables.

ACCOUNTS = Table(
    "db_accounts", {"id": "bigint", **text("uid", "username", "password_hash")}
)

HOLDINGS = Table(
    "db_holdings", {"user_id": "bigint", "card_id": "bigint", "quantity": "bigint"}
)

INPUT_TABLES = (CARD_FEED, API_RESPONSES, COLLECTION_REQUESTS, ACCOUNT_REQUESTS)
SUPPORT_TABLES = (RECENT_REQUESTS, ACCOUNT_REVIEWS)
CATALOG_TABLES = (LOOKUPS, SETS, CARDS, FACES, LINKS, TYPE_LINES)
WAREHOUSE_TABLES = (*CATALOG_TABLES, ACCOUNTS, HOLDINGS)

# (child table, foreign key column, parent table). Each foreign key references the parent's id.
FOREIGN_KEYS = (
    (SETS, "set_type_id", LOOKUPS),
    (CARDS, "card_set_id", SETS),
    (CARDS, "rarity_id", LOOKUPS),
    (CARDS, "layout_id", LOOKUPS),
    (FACES, "card_id", CARDS),
    (LINKS, "card_id", CARDS),
    (TYPE_LINES, "card_id", CARDS),
    (TYPE_LINES, "type_id", LOOKUPS),
    (HOLDINGS, "user_id", ACCOUNTS),
    (HOLDINGS, "card_id", CARDS),
)

NATURAL_KEYS = {
    LOOKUPS: ("kind", "name"),
    SETS: ("shorthand",),
    LINKS: tuple(LINKS.fields),
    TYPE_LINES: ("card_id", "type_order"),
    ACCOUNTS: ("username",),
}
