"""Load card documents into the catalog.

Each step inserts only missing rows, and parent tables are loaded before child tables. Loads are
therefore idempotent, and an interrupted load can be completed by rerunning it.
"""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame

from cardlake.errors import InputError, SettingsError
from cardlake.operators.diff import find_rows_with_new_keys, find_new_rows
from cardlake.operators.joins import matching
from cardlake.operators.keys import assign_surrogate_keys, lookup_surrogate_key
from cardlake.plans import normalise
from cardlake.plans.freshness import CATALOG_CHANGED, FreshnessStamp
from cardlake.plans.ids import get_max_used_id, build_last_id_metadata
from cardlake.schemas import BULK_CARD_FIELDS, CARD_FIELDS, text
from cardlake.sources.dumps import read_dump, refusing_malformed
from cardlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from cardlake.sources.store import Append, Replace, Store, Write
from cardlake.tables import (
    CARD_CONTENT,
    CARDS,
    FACES,
    LINKS,
    LOOKUP_KINDS,
    LOOKUPS,
    SETS,
    TYPE_LINES,
    Table,
)

log = logging.getLogger(__name__)

# Quarantine tables for rows that could not be loaded. A row is removed once a later load accepts it.
REJECTED_SETS = Table(
    "rejected_sets", {**normalise.STAGED_SETS.fields, **text("reason")}
)
REJECTED_CARDS = Table(
    "rejected_cards", {**normalise.STAGED_CARDS.fields, **text("reason")}
)

CHILD_TABLES = {"faces": FACES, "links": LINKS, "type_lines": TYPE_LINES}

# Document fields needed to build child rows, except ``oracle_id``, which flattened cards already include.
_CHILD_SOURCE_FIELDS = ("image_uris", "type_line", "card_faces", "all_parts")

_SET_REJECTION_REASON = "CASE WHEN shorthand IS NULL THEN 'no_code' WHEN set_type_id IS NULL THEN 'no_set_type' END"

_CARD_REJECTION_REASON = """
    CASE WHEN source_id IS NULL THEN 'no_id'
         WHEN rarity_id IS NULL THEN 'no_rarity'
         WHEN layout_id IS NULL THEN 'no_layout'
         WHEN set_code IS NULL THEN 'no_set'
         WHEN card_set_id IS NULL THEN 'unknown_set' END
"""

_UNRESOLVED_KEY_EXPR = """
    CASE WHEN rarity_id IS NULL THEN 'rarity'
         WHEN layout_id IS NULL THEN 'layout'
         WHEN card_set_id IS NULL THEN 'set' END
"""


@dataclass
class LoadReport:
    """Per-table row counts for one run. Each of the four lookup kinds is reported as a separate table."""

    added: Counter[str] = field(default_factory=Counter)
    updated: Counter[str] = field(default_factory=Counter)
    rejected: Counter[str] = field(default_factory=Counter)
    page_gaps: int = 0
    stamped: bool = False


def resolve_lookup_id(
    df: DataFrame, column: str, lookups: DataFrame, kind: str, id_column: str
) -> DataFrame:
    """Resolve ``column`` against the lookup values of the given kind and add the id as ``id_column``."""
    return lookup_surrogate_key(
        df, column, lookups.filter(f"kind = '{kind}'"), "name", id_column
    )


def resolve_card_keys(
    cards: DataFrame, lookups: DataFrame, sets: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``rarity_id``, ``layout_id`` and ``card_set_id``, plus ``unresolved``, which names the first missing key.

    If ``strict`` is set, raise ``InputError`` when any foreign key is unresolved.
    """
    resolved = resolve_lookup_id(cards, "rarity", lookups, "rarity", "rarity_id")
    resolved = resolve_lookup_id(resolved, "layout", lookups, "layout", "layout_id")
    resolved = lookup_surrogate_key(
        resolved, "set_code", sets, "shorthand", "card_set_id"
    )
    resolved = resolved.selectExpr("*", f"{_UNRESOLVED_KEY_EXPR} AS unresolved")
    if strict:
        invalid_row = (
            resolved.filter("unresolved IS NOT NULL")
            .select("unresolved", "rarity", "layout", "set_code")
            .first()
        )
        if invalid_row:
            raise InputError(
                f"a card has no key for its {invalid_row['unresolved']}: {invalid_row.asDict()}"
            )
    return resolved


class CatalogLoader:
    """Run the steps of one catalog load and collect their metrics in ``report``.

    Set ``small_batch`` when the input is small relative to the warehouse and cheap to reread.
    Stored tables are then scanned for matching keys without being shuffled.
    """

    def __init__(
        self,
        warehouse: Store,
        small_batch: bool = False,
        stamp: FreshnessStamp | None = None,
    ):
        self.warehouse = warehouse
        self.report = LoadReport()
        self._small_batch = small_batch
        self._stamp = stamp or FreshnessStamp.from_settings(warehouse.spark)

    def run(
        self, steps: Mapping[str, Callable[[], object]], stop_after: str | None = None
    ) -> LoadReport:
        """Run steps in order, up to and including the one named ``stop_after``."""
        if stop_after is not None and stop_after not in steps:
            raise SettingsError(
                f"no step {stop_after!r}; the steps are {', '.join(steps)}"
            )
        for name, step in steps.items():
            log.info("step %s", name)
            step()
            if name == stop_after:
                break
        log.info("%s", self.report)
        return self.report

    def add_names(self, lookup_values: DataFrame) -> None:
        """Insert new ``kind, name`` pairs into the lookup table."""
        new_values = find_new_rows(
            lookup_values.select("kind", "name"), self.warehouse.read(LOOKUPS)
        )
        last_id = get_max_used_id(self.warehouse, LOOKUPS)
        count_exprs = {kind: f"count_if(kind = '{kind}')" for kind in LOOKUP_KINDS}
        result = assign_surrogate_keys(
            new_values, ["kind", "name"], last_id, **count_exprs
        )
        if result.count:
            self.warehouse.write(
                Append(
                    LOOKUPS,
                    result.rows,
                    CATALOG_CHANGED
                    | build_last_id_metadata(LOOKUPS, last_id + result.count),
                )
            )
        self.report.added.update(result.figures)

    def add_sets(self, sets: DataFrame) -> None:
        """Insert the sets with a new ``source_id``. Their set types must already be loaded."""
        new_sets = sets.join(self.warehouse.read(SETS), "source_id", "anti")
        new_sets = resolve_lookup_id(
            new_sets,
            "set_type",
            self.warehouse.read(LOOKUPS),
            "set_type",
            "set_type_id",
        )
        validated = new_sets.selectExpr("*", f"{_SET_REJECTION_REASON} AS reason")
        self._admit("sets", validated, SETS, REJECTED_SETS)

    def backfill_sets(self, catalog: DataFrame) -> None:
        """Update both icon and release date from the upstream catalog for sets that are missing either."""
        stored = self.warehouse.read(SETS)
        update_exprs = {
            "icon": "coalesce(icon_svg_uri, icon)",
            "release_date": "coalesce(released_at, release_date)",
        }
        updates = materialize_with_metrics(
            find_incomplete_sets(stored)
            .join(
                catalog.selectExpr("id AS source_id", "icon_svg_uri", "released_at"),
                "source_id",
            )
            .filter(
                " OR ".join(
                    f"NOT {name} <=> {expr}" for name, expr in update_exprs.items()
                )
            )
            .selectExpr(
                *[f"{update_exprs.get(name, name)} AS {name}" for name in SETS.fields]
            )
        )
        if updates.count:
            merged = stored.join(updates.rows, "id", "anti").unionByName(updates.rows)
            self.warehouse.write(Replace(SETS, merged, CATALOG_CHANGED))
        self.report.updated["sets"] += updates.count

    def look_up_cards(self, documents: DataFrame, batch: DataFrame) -> DataFrame:
        """Materialize deduplicated documents with ``card_id`` and ``is_stored``, both null for new cards.

        A card that is stored twice yields two rows. The join reuses the shuffle from deduplication.
        ``batch`` must contain all the document ids, and provides them without triggering that shuffle.
        """
        stored = self._stored(
            CARDS, batch.select("id").distinct().toDF("source_id"), "source_id"
        )
        card_ids = stored.selectExpr(
            "source_id AS id", "id AS card_id", "true AS is_stored"
        )
        return materialize(documents.join(card_ids, "id", "left"))

    def add_cards(self, documents: DataFrame) -> DataFrame:
        """Insert the cards that ``look_up_cards`` did not find. Their lookup values and sets must already be loaded.

        Returns the parent rows for ``add_children``: documents of existing and inserted cards, keyed by ``card_id``.
        """
        inserted = self._admit_cards(
            normalise.project_cards(
                documents.filter("is_stored IS NULL"), _CHILD_SOURCE_FIELDS
            )
        )
        parents = documents.filter("is_stored").select(
            "card_id", "oracle_id", *_CHILD_SOURCE_FIELDS
        )
        if not self.report.added["cards"]:
            return parents
        return parents.union(inserted.select("id", "oracle_id", *_CHILD_SOURCE_FIELDS))

    def merge_cards(self, documents: DataFrame) -> None:
        """Upsert deduplicated card documents. Existing cards get updated content but keep their keys."""
        cards = normalise.project_cards(documents)
        stored = self.warehouse.read(CARDS)
        content_struct = f"struct({', '.join(CARD_CONTENT)})"
        updates = materialize_with_metrics(
            stored.join(
                cards.selectExpr("source_id", f"{content_struct} AS upstream"),
                "source_id",
            )
            .filter(f"{content_struct} <> upstream")
            .select(
                *[
                    f"upstream.{name}" if name in CARD_CONTENT else name
                    for name in CARDS.fields
                ]
            )
        )
        merged = stored.join(updates.rows, "id", "anti").unionByName(updates.rows)
        new_cards = cards.join(
            self._stored(CARDS, cards, "source_id"), "source_id", "anti"
        )
        self._admit_cards(new_cards, merged if updates.count else None)
        self.report.updated["cards"] += updates.count

    def add_children(
        self, parents: DataFrame, table_names: Sequence[str] = tuple(CHILD_TABLES)
    ) -> None:
        """Insert the missing faces, links and type lines for the parent rows returned by ``add_cards``.

        Links are compared row by row. Faces and type lines are inserted only for cards that have none,
        so that an upstream edit can't produce two rows at the same position.
        """
        # With no new cards, ``parents`` is already a plain scan and doesn't need materializing.
        if len(table_names) > 1 and self.report.added["cards"]:
            parents = materialize(parents)
        builders = {
            "faces": self._missing_faces,
            "links": self._missing_links,
            "type_lines": self._missing_type_lines,
        }
        counts = self.warehouse.write(
            *[
                Append(CHILD_TABLES[name], builders[name](parents), CATALOG_CHANGED)
                for name in table_names
            ]
        )
        self.report.added.update(
            {name: counts[CHILD_TABLES[name]] for name in table_names}
        )

    def stamp(self, *extra_writes: Write) -> None:
        """Update the freshness timestamp if any run has changed the catalog since it was last set.

        ``extra_writes`` are committed atomically with the timestamp.
        """
        freshness_writes = self._stamp.writes(self.warehouse)
        self.report.stamped = bool(freshness_writes)
        self.warehouse.write(*extra_writes, *freshness_writes)

    def _stored(self, table: Table, batch: DataFrame, join_key: str) -> DataFrame:
        stored = self.warehouse.read(table)
        return (
            matching(stored, batch, join_key, unique=True)
            if self._small_batch
            else stored
        )

    def _missing_faces(self, parents: DataFrame) -> DataFrame:
        faces = normalise.flatten_faces(parents, keep=["card_id"]).withColumnRenamed(
            "cmc", "converted_cost"
        )
        return find_rows_with_new_keys(
            faces, self._stored(FACES, parents, "card_id"), "card_id"
        )

    def _missing_links(self, parents: DataFrame) -> DataFrame:
        return find_new_rows(
            normalise.flatten_links(parents, keep=["card_id"]),
            self._stored(LINKS, parents, "card_id"),
        )

    def _missing_type_lines(self, parents: DataFrame) -> DataFrame:
        without_type_line = find_rows_with_new_keys(
            parents, self._stored(TYPE_LINES, parents, "card_id"), "card_id"
        )
        tokens = normalise.type_tokens(without_type_line, keep=["card_id"])
        return resolve_lookup_id(
            tokens, "type_name", self.warehouse.read(LOOKUPS), "card_type", "type_id"
        )

    def _admit_cards(
        self, new_cards: DataFrame, replacement_rows: DataFrame | None = None
    ) -> DataFrame:
        new_cards = resolve_card_keys(
            new_cards, self.warehouse.read(LOOKUPS), self.warehouse.read(SETS)
        )
        validated = new_cards.selectExpr("*", f"{_CARD_REJECTION_REASON} AS reason")
        return self._admit("cards", validated, CARDS, REJECTED_CARDS, replacement_rows)

    def _admit(
        self,
        report_key: str,
        validated: DataFrame,
        table: Table,
        quarantine: Table,
        replacement_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Insert and return the rows with no rejection ``reason``, assigning surrogate keys. Quarantine the rest.

        If given, ``replacement_rows`` overwrites the table's existing rows in the same commit.
        """
        order_by = ["reason IS NOT NULL", "source_id"]
        last_id = get_max_used_id(self.warehouse, table)
        rows, count, metrics = assign_surrogate_keys(
            validated, order_by, last_id, rejected="count(reason)"
        )
        n_accepted = count - metrics["rejected"]
        self.report.added[report_key] += n_accepted
        self.report.rejected[report_key] += metrics["rejected"]

        writes: list[Write] = []
        metadata = CATALOG_CHANGED | build_last_id_metadata(table, last_id + n_accepted)
        accepted = rows.filter("reason IS NULL")
        if replacement_rows is not None:
            writes.append(
                Replace(
                    table,
                    replacement_rows.unionByName(accepted.select(*table.fields)),
                    metadata,
                )
            )
        elif n_accepted:
            writes.append(Append(table, accepted, metadata))
        if metrics["rejected"] or (count and self.warehouse.folders(quarantine)):
            quarantined = self.warehouse.read(quarantine)
            not_retried = quarantined.join(
                rows, quarantined["source_id"].eqNullSafe(rows["source_id"]), "anti"
            )
            rejected = rows.filter("reason IS NOT NULL").select(*quarantine.fields)
            writes.append(Replace(quarantine, not_retried.unionByName(rejected)))
        self.warehouse.write(*writes)
        return accepted


def find_incomplete_sets(sets: DataFrame) -> DataFrame:
    """Return the sets that are missing an icon or a release date."""
    return sets.filter("icon IS NULL OR release_date IS NULL")


def load_feed(
    warehouse: Store,
    feed: DataFrame,
    *,
    children: Sequence[str] = tuple(CHILD_TABLES),
    stop_after: str | None = None,
    stamp: FreshnessStamp | None = None,
) -> LoadReport:
    """Insert new records from a bulk feed, tolerating missing or extra fields. Existing rows are never updated.

    The steps are ``names``, ``sets``, ``cards``, ``children`` and ``stamp``.
    """
    loader, feed = CatalogLoader(warehouse, stamp=stamp), normalise.conform_cards(
        feed, BULK_CARD_FIELDS
    )
    documents = normalise.deduplicate_documents(feed).select(*CARD_FIELDS)
    load_cards = cache(lambda: loader.add_cards(loader.look_up_cards(documents, feed)))
    steps = {
        "names": lambda: loader.add_names(normalise.extract_lookup_values(feed)),
        "sets": lambda: loader.add_sets(normalise.extract_feed_sets(feed)),
        "cards": load_cards,
        "children": lambda: loader.add_children(load_cards(), children),
        "stamp": loader.stamp,
    }
    with scratch_scope(warehouse.spark):
        return loader.run(steps, stop_after)


def load_dump(
    warehouse: Store, dump_path: str, *, stop_after: str | None = None
) -> LoadReport:
    """Load a JSON dump. It is parsed once, in full, before anything is written to the warehouse."""
    with scratch_scope(warehouse.spark):
        with refusing_malformed(dump_path):
            feed = materialize(read_dump(warehouse.spark, dump_path))
        return load_feed(warehouse, feed, stop_after=stop_after)


def load_feed_sets(warehouse: Store, feed: DataFrame) -> LoadReport:
    """Insert only the new sets from a bulk feed, along with the set types they reference."""
    loader = CatalogLoader(warehouse)
    with scratch_scope(warehouse.spark):
        loader.add_names(normalise.extract_lookup_values(feed, ["set_type"]))
        loader.add_sets(normalise.extract_feed_sets(feed))
        loader.stamp()
    return loader.report


def upsert_cards(warehouse: Store, feed: DataFrame) -> LoadReport:
    """Insert new cards from a feed and update existing cards whose content has changed."""
    loader = CatalogLoader(warehouse)
    with scratch_scope(warehouse.spark):
        loader.add_names(normalise.extract_lookup_values(feed))
        loader.add_sets(normalise.extract_feed_sets(feed))
        loader.merge_cards(normalise.deduplicate_documents(feed))
        loader.stamp()
    return loader.report
