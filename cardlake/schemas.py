"""Schemas of the upstream documents. Every read uses an explicit schema; none is inferred."""

from collections.abc import Iterable

Fields = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def text(*names: str) -> Fields:
    """Return string-typed fields with the given names."""
    return dict.fromkeys(names, "string")


def select_fields(fields: Fields, names: Iterable[str]) -> Fields:
    """Select the named fields, in the order of ``names``."""
    return {name: fields[name] for name in names}


def to_ddl(fields: Fields) -> str:
    """Format fields as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def to_struct_type(fields: Fields) -> str:
    """Format fields as a Spark SQL ``struct<...>`` type string."""
    return f"struct<{to_ddl(fields)}>"


def to_upstream_fields(fields: Fields) -> Fields:
    """Rename fields to their upstream JSON keys: ``set_code`` becomes ``set``."""
    return {
        "set" if name == "set_code" else name: data_type
        for name, data_type in fields.items()
    }


IMAGE_URIS_TYPE = "struct<small string, normal string>"

FACE_FIELDS = {
    **text("object", "name", "mana_cost", "type_line", "oracle_text"),
    "cmc": "double",
    **text("flavor_text", "loyalty", "oracle_id", "power", "toughness"),
    "image_uris": IMAGE_URIS_TYPE,
}

PART_FIELDS = text("object", "component", "id")

# The 19 fields of a card document that the warehouse is built from.
CARD_FIELDS = {
    **text(
        "name", "mana_cost", "oracle_text", "flavor_text", "artist", "collector_number"
    ),
    **text("power", "toughness", "set_code", "id"),
    "cmc": "double",
    **text("oracle_id", "rarity", "layout"),
    "card_faces": f"array<{to_struct_type(FACE_FIELDS)}>",
    "image_uris": IMAGE_URIS_TYPE,
    **text("loyalty", "type_line"),
    "all_parts": f"array<{to_struct_type(PART_FIELDS)}>",
}

# Fields read by a bulk load: the position in the dump, the card fields and the card's set fields.
BULK_CARD_FIELDS = {
    "feed_pos": "bigint",
    **CARD_FIELDS,
    **text("set_id", "set_name", "set_type", "set_search_uri"),
}

# The full bulk document schema, including fields used only by reports and models.
BULK_DOCUMENT_FIELDS = {
    **BULK_CARD_FIELDS,
    **text("lang", "released_at"),
    "colors": "array<string>",
    "prices": "struct<usd string, usd_foil string>",
}

# Schema of one entry in the upstream set list.
SET_ENTRY_FIELDS = {
    **text(
        "id", "code", "name", "set_type", "search_uri", "icon_svg_uri", "released_at"
    ),
    "card_count": "bigint",
}
