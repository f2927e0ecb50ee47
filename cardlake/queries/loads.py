"""Catalog load and sync queries. Each query runs a job and reads back its output tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.sql import named_exprs
from cardlake.operators.joins import skew_join
from cardlake.operators.keys import (
    assign_surrogate_keys,
    join_parent_columns,
    get_max_id,
)
from cardlake.plans import load, loader, normalise, sync
from cardlake.queries.dataset import Dataset
from cardlake.reports.catalog import assemble_type_lines
from cardlake.reports.drift import cards_per_set, with_card_dimensions
from cardlake.schemas import text
from cardlake.sources import responses as saved
from cardlake.sources.scratch import materialize
from cardlake.sources.store import Store
from cardlake.streaming import inbox
from cardlake.streaming.feed import stream_feed
from cardlake.tables import (
    API_RESPONSES,
    CARD_CONTENT,
    CARD_FEED,
    CARDS,
    FACES,
    LINKS,
    LOOKUP_KINDS,
    LOOKUPS,
    SETS,
    TYPE_LINES,
)

_CHILD_COUNT_TABLES = {"n_faces": FACES, "n_links": LINKS, "n_type_rows": TYPE_LINES}

_SET_ACTION = """
    CASE WHEN after IS NULL THEN 'rejected'
         WHEN before IS NULL THEN 'inserted'
         WHEN before <> after THEN 'backfilled'
         ELSE 'unchanged' END
"""

_CARD_ACTION = """
    CASE WHEN kept_id IS NULL THEN 'inserted'
         WHEN in_feed IS NULL THEN 'absent'
         WHEN before <> after THEN 'updated'
         ELSE 'unchanged' END
"""


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a JSON dump of the feed into an empty warehouse and return all cards."""
    data = Dataset(spark, data_dir)
    warehouse = data.new_store("warehouse")
    load.load_dump(warehouse, data.feed_as_dump())
    type_lines = assemble_type_lines(
        warehouse.read(TYPE_LINES), warehouse.read(LOOKUPS)
    ).toDF("id", "type_text")
    return (
        _with_child_counts(
            warehouse, _with_card_dimensions(warehouse, warehouse.read(CARDS))
        )
        .join(type_lines, "id", "left")
        .select(
            "source_id",
            "name",
            "shorthand",
            "rarity",
            "layout",
            "n_faces",
            "n_links",
            "type_text",
        )
    )


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a JSON dump into the warehouse and return each table's initial, inserted and final row counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    report = load.load_dump(warehouse, data.feed_as_dump())

    non_lookup_tables = {"sets": SETS, "cards": CARDS, **load.CHILD_TABLES}
    label_exprs = {
        LOOKUPS: "kind",
        **{table: f"'{name}'" for name, table in non_lookup_tables.items()},
    }
    labelled_dfs = [
        source.read(table).selectExpr(
            f"{label_expr} AS table_name", f"{source is warehouse} AS is_after"
        )
        for source in (data, warehouse)
        for table, label_expr in label_exprs.items()
    ]
    counts = (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("table_name")
        .agg(
            *named_exprs(
                rows_before="count_if(NOT is_after)", rows_after="count_if(is_after)"
            )
        )
    )
    values_sql = ", ".join(
        f"('{name}', {report.added[name]}L)"
        for name in (*LOOKUP_KINDS, *non_lookup_tables)
    )
    return (
        spark.sql(f"VALUES {values_sql} AS report(table_name, rows_added)")
        .join(counts, "table_name", "left")
        .fillna(0)
        .select("table_name", "rows_before", "rows_added", "rows_after")
    )


def resume_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a bulk load after the cards stage, resume it, and return each card's child row counts."""
    data = Dataset(spark, data_dir)
    interrupted_warehouse = data.warehouse_copy()
    dump = data.feed_as_dump()
    load.load_dump(interrupted_warehouse, dump, stop_after="cards")
    warehouse = Store(spark, interrupted_warehouse.root)
    load.load_dump(warehouse, dump)
    return _get_load_state(data, warehouse, warehouse.read(CARDS))


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the catalog and return the action taken for each upstream set and whether its card count now matches."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    sync.sync_catalog(warehouse, data.responses)

    sets_before = data.sets.selectExpr(
        "source_id", "struct(icon, release_date) AS before"
    )
    sets_after = warehouse.read(SETS).selectExpr(
        "source_id", "struct(icon, release_date) AS after"
    )
    # A sync never changes set codes or gives a new set an id that a card already references,
    # so a single join is enough for both the before and after counts.
    cards = data.cards.selectExpr("card_set_id", "false AS is_after")
    cards = cards.union(warehouse.read(CARDS).selectExpr("card_set_id", "true"))
    agg_exprs = {
        "cards_before": "count_if(NOT is_after)",
        "cards_after": "count_if(is_after)",
    }
    counts = cards_per_set(warehouse.read(SETS), cards, **agg_exprs).withColumnRenamed(
        "shorthand", "code"
    )

    sets = warehouse.read(sync.UPSTREAM_SETS).selectExpr(
        "id AS source_id", "code", "card_count"
    )
    sets = skew_join(
        sets.join(sets_before, "source_id", "left").join(
            sets_after, "source_id", "left"
        ),
        counts,
        "code",
        "left",
    )
    return sets.fillna({"cards_before": 0, "cards_after": 0}).selectExpr(
        *("source_id", "code", "card_count"),
        f"{_SET_ACTION} AS set_action",
        *("cards_before", "cards_after"),
        "cards_after <=> card_count AS in_step",
    )


def resume_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a sync after the cards stage, resume it, and return each crawled card's child row counts."""
    data = Dataset(spark, data_dir)
    interrupted_warehouse = data.warehouse_copy()
    sync.sync_catalog(interrupted_warehouse, data.responses, stop_after="cards")
    unfinished_sets = materialize(interrupted_warehouse.read(sync.UNFINISHED_SETS))
    warehouse = Store(spark, interrupted_warehouse.root)
    sync.sync_catalog(warehouse, data.responses)

    first_pages = data.responses.join(unfinished_sets, "set_code", "semi")
    crawled_ids = (
        saved.explode_documents(saved.parse_card_pages(first_pages, text("id")))
        .selectExpr("id AS source_id")
        .distinct()
    )
    return _get_load_state(
        data, warehouse, warehouse.read(CARDS).join(crawled_ids, "source_id", "semi")
    )


def run_loader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader with the DOWNLOAD strategy, then the API strategy, and return all sets."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    locations = {
        "warehouse": warehouse.root,
        "snapshot": data.new_store("snapshot").root,
        "delivery": data.feed_as_dump(),
        "responses": data.paths(API_RESPONSES),
    }
    for strategy in ("DOWNLOAD", "API"):
        loader.run_loader(spark, loader.LoaderSettings(strategy, **locations))

    sets = warehouse.refresh().read(SETS)
    counts = cards_per_set(sets, warehouse.read(CARDS))
    return skew_join(
        _with_set_type(warehouse, sets), counts, "shorthand", "left"
    ).selectExpr(
        "source_id",
        "shorthand",
        "name",
        "set_type",
        "icon",
        "release_date",
        "coalesce(db_count, 0) AS n_cards",
    )


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in order, with restarts, and return the inserted cards with their child row counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    inbox.replay(
        CARD_FEED,
        inbox.split_in_order(data.feed, "feed_pos"),
        partial(stream_feed, warehouse),
    )
    new_cards = warehouse.refresh().read_own(CARDS)
    new_cards = join_parent_columns(
        new_cards, "card_set_id", warehouse.read(SETS), shorthand="shorthand"
    )
    return _with_child_counts(warehouse, new_cards).select(
        "source_id", "name", "shorthand", *_CHILD_COUNT_TABLES
    )


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the inserted set types, rarities, layouts and card types."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    load.load_feed(warehouse, data.feed, stop_after="names")
    return warehouse.read_own(LOOKUPS).select("kind", "name", "id")


def load_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sets from the feed and return the inserted rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    load.load_feed_sets(warehouse, data.feed)
    return _with_set_type(warehouse, warehouse.read_own(SETS))


def load_catalog_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sets from the upstream catalog and return the inserted rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    sync.load_catalog_sets(warehouse, data.responses)
    return _with_set_type(warehouse, warehouse.read_own(SETS))


def backfill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill incomplete sets from upstream and return every set's icon and release date."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    details_expr = "struct(icon, release_date)"
    sync.backfill_sets(warehouse, data.responses)
    return join_parent_columns(
        warehouse.read(SETS), "id", data.sets, before=details_expr
    ).selectExpr(
        "id",
        "source_id",
        "icon",
        "release_date",
        f"{details_expr} <> before AS changed",
    )


def resolve_card_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed card's rarity, layout and set foreign keys, and report the first unresolved one."""
    data = Dataset(spark, data_dir)
    resolved_cards = load.resolve_card_keys(
        normalise.deduplicate_documents(data.feed), data.lookups, data.sets
    )
    return resolved_cards.select(
        "id", "rarity_id", "layout_id", "card_set_id", "unresolved"
    )


def assign_card_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys of stored cards, plus the next available keys for new feed cards."""
    data = Dataset(spark, data_dir)
    new_source_ids = (
        data.feed.selectExpr("id AS source_id")
        .distinct()
        .join(data.cards, "source_id", "anti")
    )
    new_keys = assign_surrogate_keys(
        new_source_ids, ["source_id"], after=get_max_id(data.cards)
    ).rows
    return data.cards.selectExpr("source_id", "id", "false AS is_new").union(
        new_keys.selectExpr("source_id", "id", "true")
    )


def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the inserted cards."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    load.load_feed(warehouse, data.feed, stop_after="cards")
    new_cards = _with_card_dimensions(warehouse, warehouse.read_own(CARDS))
    return new_cards.select(
        "source_id", *CARD_CONTENT, "shorthand", "rarity", "layout", "id"
    )


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the quarantined sets and cards with their rejection reasons."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    load.load_feed(warehouse, data.feed, stop_after="cards")
    sets = warehouse.read(load.REJECTED_SETS)
    cards = warehouse.read(load.REJECTED_CARDS)
    return cards.selectExpr(
        "'card' AS kind", "source_id", "name", "set_code", "reason"
    ).union(sets.selectExpr("'set'", "source_id", "name", "shorthand", "reason"))


def load_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the inserted faces."""
    _, new_faces = _load_children(Dataset(spark, data_dir), "faces")
    return new_faces.selectExpr(
        "source_id", "face_index", "* EXCEPT (source_id, face_index, card_id)"
    )


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the inserted links."""
    _, new_links = _load_children(Dataset(spark, data_dir), "links")
    return new_links.select("source_id", "object", "component", "related_card")


def load_type_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return the inserted type-line rows, with each type's pre-existing lookup id, if any."""
    data = Dataset(spark, data_dir)
    warehouse, new_rows = _load_children(data, "type_lines")
    new_rows = join_parent_columns(
        new_rows, "type_id", warehouse.read(LOOKUPS), type_name="name"
    )
    new_rows = join_parent_columns(
        new_rows, "type_id", data.lookups, stored_type_id="id"
    )
    return new_rows.select("source_id", "type_order", "type_name", "stored_type_id")


def upsert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected cards from the feed and return every card with its merge action."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_copy()
    content_expr = f"struct({', '.join(CARD_CONTENT)})"
    load.upsert_cards(warehouse, data.feed)
    merged_cards = warehouse.read(CARDS).selectExpr("*", f"{content_expr} AS after")
    return (
        join_parent_columns(
            merged_cards, "id", data.cards, kept_id="id", before=content_expr
        )
        .join(
            data.feed.selectExpr("id AS source_id", "true AS in_feed").distinct(),
            "source_id",
            "left",
        )
        .selectExpr(
            "source_id",
            f"{_CARD_ACTION} AS action",
            "kept_id",
            "name",
            "text",
            "artist",
            "image",
        )
    )


def _load_children(data: Dataset, table_name: str) -> tuple[Store, DataFrame]:
    warehouse = data.warehouse_copy()
    load.load_feed(warehouse, data.feed, children=[table_name])
    new_rows = warehouse.read_own(load.CHILD_TABLES[table_name])
    return warehouse, join_parent_columns(
        new_rows, "card_id", warehouse.read(CARDS), source_id="source_id"
    )


def _with_card_dimensions(warehouse: Store, cards: DataFrame) -> DataFrame:
    return with_card_dimensions(cards, warehouse.read(SETS), warehouse.read(LOOKUPS))


def _with_set_type(warehouse: Store, sets: DataFrame) -> DataFrame:
    sets_with_type = join_parent_columns(
        sets, "set_type_id", warehouse.read(LOOKUPS), set_type="name"
    )
    return sets_with_type.select(
        "source_id",
        "shorthand",
        "name",
        "search_uri",
        "set_type",
        "icon",
        "release_date",
        "id",
    )


def _with_child_counts(warehouse: Store, cards: DataFrame) -> DataFrame:
    child_dfs = [
        warehouse.read(table).selectExpr("card_id AS id", f"'{name}' AS child")
        for name, table in _CHILD_COUNT_TABLES.items()
    ]
    agg_exprs = {name: f"count_if(child = '{name}')" for name in _CHILD_COUNT_TABLES}
    counts = (
        reduce(DataFrame.union, child_dfs).groupBy("id").agg(*named_exprs(**agg_exprs))
    )
    return cards.join(counts, "id", "left").fillna(0, list(_CHILD_COUNT_TABLES))


def _get_load_state(data: Dataset, warehouse: Store, cards: DataFrame) -> DataFrame:
    joined_cards = join_parent_columns(
        _with_child_counts(warehouse, cards), "id", data.cards, stored_as="source_id"
    )
    return joined_cards.selectExpr(
        "source_id", "stored_as IS NULL AS is_new", *_CHILD_COUNT_TABLES
    )
