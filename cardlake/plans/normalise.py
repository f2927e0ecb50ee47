"""Normalise nested card documents into flat tables with natural keys.

Apart from deduplication, every transformation here is a projection or an explode and needs no
shuffle. ``keep`` lists the document columns to pass through to each child row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.functions import cards as card
from cardlake.operators.dedupe import first_per_key
from cardlake.schemas import CARD_FIELDS, Fields, to_ddl, text
from cardlake.sources.scratch import materialize, scratch_scope
from cardlake.sources.store import Replace, Store
from cardlake.tables import CARD_CONTENT, LOOKUP_KINDS, Table

STAGED_CARDS = Table(
    "cards",
    {"source_id": "string", **CARD_CONTENT, **text("set_code", "rarity", "layout")},
)
STAGED_FACES = Table(
    "faces",
    {
        "id": "string",
        "face_index": "int",
        **text("object", "name", "mana_cost", "oracle_text"),
        "cmc": "double",
        **text("flavor_text", "loyalty", "oracle_id", "power", "toughness", "image"),
    },
)
STAGED_LINKS = Table("links", text("source_id", "object", "component", "related_card"))
STAGED_TYPE_LINES = Table(
    "type_lines", {"id": "string", "type_order": "int", "type_name": "string"}
)
STAGED_SETS = Table(
    "sets", text("source_id", "shorthand", "name", "search_uri", "set_type")
)
STAGED_NAMES = {
    "rarity": Table("rarities", text("name")),
    "layout": Table("layouts", text("name")),
    "card_type": Table("types", text("name")),
}
STAGING_TABLES = (
    STAGED_CARDS,
    STAGED_FACES,
    STAGED_LINKS,
    STAGED_TYPE_LINES,
    STAGED_SETS,
    *STAGED_NAMES.values(),
)


def conform_cards(documents: DataFrame, fields: Fields = CARD_FIELDS) -> DataFrame:
    """Conform documents to the schema in ``fields``, filling missing columns with null and dropping extra ones.

    Dumps and saved API pages are already read with this schema.
    """
    documents = documents.withColumnRenamed("set", "set_code")
    scalar_cols = [
        name for name in documents.columns if fields.get(name) in ("string", "double")
    ]
    typed = documents.withColumns(
        {name: F.expr(f"try_cast({name} AS {fields[name]})") for name in scalar_cols}
    )
    return typed.to(StructType.fromDDL(to_ddl(fields)))


def deduplicate_documents(feed: DataFrame) -> DataFrame:
    """Deduplicate documents by card id, keeping the first occurrence in the feed."""
    return first_per_key(feed, ["id"], ["feed_pos"])


def project_cards(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project each document to a flat row with the warehouse column names. Face-level fields are not used."""
    column_exprs = {
        "source_id": "id",
        "mana_cost": "nullif(mana_cost, '')",
        "text": "oracle_text",
        "flavor": "flavor_text",
        "converted_cost": "cmc",
        "image": card.CARD_IMAGE,
    }
    return documents.selectExpr(
        *[f"{column_exprs.get(name, name)} AS {name}" for name in STAGED_CARDS.fields],
        *keep,
    )


def flatten_faces(documents: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Return one row per face, numbered from 1. The source of the image and oracle id depends on the card's structure."""
    faces = documents.selectExpr(*keep, f"posexplode({card.FACES}) AS (position, face)")
    blank_as_null = {
        name: F.expr(f"nullif({name}, '')") for name in ("mana_cost", "oracle_text")
    }
    return faces.selectExpr(*keep, "position + 1 AS face_index", "face.*").withColumns(
        blank_as_null
    )


def flatten_links(
    documents: DataFrame, keep: Sequence[str] = ("id AS source_id",)
) -> DataFrame:
    """Return one row per related card, including self-references and duplicates."""
    return documents.selectExpr(
        *keep, "inline(all_parts) AS (object, component, related_card)"
    )


def type_tokens(documents: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Return one row per type line token, numbered from 1, falling back to the faces' type lines."""
    tokens = documents.selectExpr(
        *keep, f"posexplode({card.TYPE_WORDS}) AS (position, type_name)"
    )
    return tokens.selectExpr(*keep, "position + 1 AS type_order", "type_name")


def extract_lookup_values(
    documents: DataFrame, kinds: Sequence[str] = LOOKUP_KINDS
) -> DataFrame:
    """Return ``id, kind, name`` for every occurrence of a set type, rarity, layout or type token."""
    array_exprs = {
        kind: card.TYPE_WORDS if kind == "card_type" else f"array({kind})"
        for kind in kinds
    }
    map_args = ", ".join(f"'{kind}', {expr}" for kind, expr in array_exprs.items())
    names_by_kind = documents.selectExpr(
        "id", f"explode(map({map_args})) AS (kind, names)"
    )
    return names_by_kind.selectExpr("id", "kind", "explode(names) AS name").filter(
        "name IS NOT NULL"
    )


def extract_feed_sets(feed: DataFrame) -> DataFrame:
    """Extract the sets referenced in a feed, keeping the first occurrence of each. Feeds have no icons or dates."""
    return first_per_key(
        feed.filter("set_id IS NOT NULL"), ["set_id"], ["feed_pos"]
    ).selectExpr(
        "set_id AS source_id",
        "set_code AS shorthand",
        "set_name AS name",
        "set_search_uri AS search_uri",
        "set_type",
        "string(NULL) AS icon",
        "date(NULL) AS release_date",
    )


def extract_catalog_sets(catalog: DataFrame) -> DataFrame:
    """Extract the sets from the upstream catalog, with the same schema as ``extract_feed_sets``."""
    return catalog.selectExpr(
        "id AS source_id",
        "code AS shorthand",
        "name",
        "search_uri",
        "set_type",
        "icon_svg_uri AS icon",
        "released_at AS release_date",
    )


def stage_feed(staging: Store, feed: DataFrame) -> dict[Table, int]:
    """Normalise a feed and atomically overwrite all eight staging tables."""
    with scratch_scope(staging.spark):
        documents = materialize(deduplicate_documents(feed).select(*CARD_FIELDS))
        return staging.write(
            Replace(STAGED_CARDS, project_cards(documents)),
            Replace(STAGED_FACES, flatten_faces(documents)),
            Replace(STAGED_LINKS, flatten_links(documents)),
            Replace(STAGED_TYPE_LINES, type_tokens(documents)),
            Replace(STAGED_SETS, extract_feed_sets(feed)),
            *[
                Replace(
                    table, extract_lookup_values(feed, [kind]).select("name").distinct()
                )
                for kind, table in STAGED_NAMES.items()
            ],
        )
