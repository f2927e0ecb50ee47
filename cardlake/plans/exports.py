"""Export warehouse data for downstream consumers. Each export atomically overwrites the previous one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, left, lit, url_encode

from cardlake.functions.payloads import encode_entry, encode_payload
from cardlake.functions.sql import named_exprs
from cardlake.operators.keys import join_parent_columns
from cardlake.operators.ordering import scan_in_order
from cardlake.plans.holdings import CURRENT_HOLDINGS
from cardlake.reports.catalog import card_catalog
from cardlake.reports.collections import collection_listing
from cardlake.schemas import text
from cardlake.sources.store import Store
from cardlake.tables import (
    ACCOUNTS,
    CARDS,
    FACES,
    LINKS,
    LOOKUPS,
    SETS,
    TYPE_LINES,
    Table,
)

CARD_DOCUMENTS = Table(
    "card_documents",
    {
        **text("source_id", "name", "text", "shorthand", "rarity"),
        "faces": "array<struct<face_index int, name string, oracle_text string, image string>>",
        "links": "array<struct<component string, related_card string>>",
    },
    format="json",
)

COLLECTION_PAYLOADS = Table(
    "collection_payloads",
    {
        "user_id": "bigint",
        "batch_no": "bigint",
        "n_items": "bigint",
        "payload": "string",
    },
    format="json",
)

COLLECTION_LISTING = Table(
    "collection_listing",
    {
        "user_id": "bigint",
        "card_id": "bigint",
        **text("username", "name", "shorthand", "collector_number", "rarity"),
        "quantity": "bigint",
        "line_no": "bigint",
        "page_no": "bigint",
    },
)

CARD_CATALOG = Table(
    "card_catalog",
    {
        "card_id": "bigint",
        **text("name", "shorthand", "set_name"),
        "release_date": "date",
        **text("set_type", "rarity", "layout", "type_line", "image", "set_type_folder"),
    },
    partition_by=("set_type_folder",),
)


def export_catalog(warehouse: Store, target: Store) -> int:
    """Write ``CARD_CATALOG``, one denormalised row per card, partitioned by set type."""
    catalog = card_catalog(
        *map(warehouse.read, (CARDS, SETS, LOOKUPS, FACES, TYPE_LINES))
    )
    return target.replace(
        CARD_CATALOG,
        catalog.withColumn("set_type_folder", _partition_value(col("set_type"))),
    )


def export_documents(warehouse: Store, target: Store) -> int:
    """Write ``CARD_DOCUMENTS``, one line of JSON per card, for an API cache or a search index."""
    return target.replace(
        CARD_DOCUMENTS,
        build_card_documents(
            *map(warehouse.read, (CARDS, SETS, LOOKUPS, FACES, LINKS))
        ),
    )


def export_listing(warehouse: Store, target: Store) -> int:
    """Write ``COLLECTION_LISTING``, every collection paginated for serving."""
    tables = map(warehouse.read, (CARDS, SETS, LOOKUPS, ACCOUNTS))
    return target.replace(
        COLLECTION_LISTING,
        collection_listing(CURRENT_HOLDINGS.read(warehouse), *tables),
    )


def export_payloads(warehouse: Store, target: Store) -> int:
    """Write ``COLLECTION_PAYLOADS``, a backup of every collection encoded as request payloads."""
    payloads = build_collection_payloads(
        CURRENT_HOLDINGS.read(warehouse), warehouse.read(CARDS), warehouse.read(SETS)
    )
    return target.replace(COLLECTION_PAYLOADS, payloads)


EXPORTS = {
    "catalog": export_catalog,
    "documents": export_documents,
    "listing": export_listing,
    "payloads": export_payloads,
}


def _partition_value(set_type: Column) -> Column:
    """Encode a set type as a path-safe partition value.

    Partition paths can't hold arbitrary strings or distinguish empty from null, so ``set_type``
    is also stored as a regular column.
    """
    return concat(lit("t-"), left(url_encode(set_type), lit(64)))


def read_exported_catalog(target: Store, set_type: str | None = None) -> DataFrame:
    """Read the exported catalog, optionally filtered to one set type using partition pruning."""
    catalog = target.read(CARD_CATALOG)
    if set_type is not None:
        partition_value = _partition_value(lit(set_type))
        catalog = catalog.filter(
            (col("set_type_folder") == partition_value) & (col("set_type") == set_type)
        )
    return catalog.drop("set_type_folder")


def build_card_documents(
    cards: DataFrame,
    sets: DataFrame,
    lookups: DataFrame,
    faces: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Build one nested document per stored card, with its distinct faces and links in sorted arrays."""
    face_struct = "struct(face_index, name, oracle_text, image)"
    faces_by_card = faces.groupBy("card_id").agg(
        *named_exprs(faces=f"sort_array(collect_set({face_struct}))")
    )
    link_struct = "struct(component, related_card)"
    links_by_card = links.groupBy("card_id").agg(
        *named_exprs(links=f"sort_array(collect_set({link_struct}))")
    )
    cards_with_set = join_parent_columns(
        cards.withColumnRenamed("id", "card_id"),
        "card_set_id",
        sets,
        shorthand="shorthand",
    )
    return (
        join_parent_columns(cards_with_set, "rarity_id", lookups, rarity="name")
        .join(faces_by_card, "card_id", "left")
        .join(links_by_card, "card_id", "left")
        .select(
            *("source_id", "name", "text", "shorthand", "rarity"),
            *named_exprs(
                faces="coalesce(faces, array())", links="coalesce(links, array())"
            ),
        )
    )


def build_collection_payloads(
    holdings: DataFrame, cards: DataFrame, sets: DataFrame, batch_size: int = 100
) -> DataFrame:
    """Build the request payloads that would restore every collection, with up to ``batch_size`` entries each."""
    cards_with_set = join_parent_columns(
        cards, "card_set_id", sets, "inner", set_code="shorthand"
    )
    entries = join_parent_columns(
        holdings.filter("quantity <> 0"),
        "card_id",
        cards_with_set,
        "inner",
        set_code="set_code",
        card_ref="source_id",
    )
    numbered = scan_in_order(
        entries.drop("card_id"), ["user_id"], ["card_ref"], number="entry_no"
    )
    sorted_entries_expr = "sort_array(collect_list(struct(entry_no, entry))).entry"
    return (
        numbered.select(
            "user_id",
            "entry_no",
            *named_exprs(entry=encode_entry("set_code", "card_ref", "quantity")),
        )
        .groupBy(
            "user_id", *named_exprs(batch_no=f"(entry_no - 1) div {batch_size:d} + 1")
        )
        .agg(
            *named_exprs(
                n_items="count(*)", payload=encode_payload(sorted_entries_expr)
            )
        )
    )
