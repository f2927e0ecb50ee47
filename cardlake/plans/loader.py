"""Entry point for catalog loads. The configured strategy selects the data source."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cardlake.errors import InputError, SettingsError
from cardlake.plans.load import LoadReport, load_dump, load_feed
from cardlake.plans.sync import sync_catalog
from cardlake.sources.dumps import read_dump, refusing_malformed
from cardlake.sources.files import Location
from cardlake.sources.scans import read_for_parsing
from cardlake.sources.store import Store
from cardlake.tables import API_RESPONSES, CARD_FEED

log = logging.getLogger(__name__)

# Locations that each strategy requires in addition to the warehouse. The first is its input.
_REQUIRED_LOCATIONS = {
    "LOCAL": ("snapshot",),
    "DOWNLOAD": ("delivery", "snapshot"),
    "API": ("responses",),
}

STRATEGIES = tuple(_REQUIRED_LOCATIONS)


@dataclass(frozen=True)
class LoaderSettings:
    """The strategy, source locations and target warehouse for a load.

    ``DOWNLOAD`` ingests the dump at ``delivery`` into ``snapshot``, then loads it. ``LOCAL`` loads
    the existing ``snapshot``, which may also be a plain JSON dump. ``API`` syncs from the Parquet
    table of saved ``responses``, which may span several directories.
    """

    strategy: str
    warehouse: str
    snapshot: str | None = None
    delivery: str | None = None
    responses: str | Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.strategy not in _REQUIRED_LOCATIONS:
            raise SettingsError(
                f"unknown strategy {self.strategy!r}; use one of {', '.join(STRATEGIES)}"
            )
        for name in ("warehouse", *_REQUIRED_LOCATIONS[self.strategy]):
            if not getattr(self, name):
                raise SettingsError(f"strategy {self.strategy} needs a {name} location")

    @property
    def sources(self) -> list[str]:
        """The input paths for the configured strategy."""
        paths = getattr(self, _REQUIRED_LOCATIONS[self.strategy][0])
        return [paths] if isinstance(paths, str) else list(paths)


def land_snapshot(snapshot: Store, dump_path: str) -> int:
    """Overwrite the raw Parquet snapshot with a dump and return the document count.

    If the dump is missing or malformed, the previous snapshot is preserved.
    """
    with refusing_malformed(dump_path):
        return snapshot.replace(
            CARD_FEED, read_dump(snapshot.spark, dump_path, CARD_FEED.fields)
        )


def run_loader(spark: SparkSession, settings: LoaderSettings) -> LoadReport:
    """Run one load and return its report. A failed run raises an exception and is safe to retry."""
    for source in settings.sources:
        if not Location(spark, source).exists():
            raise InputError(f"there is nothing to load at {source}")
    log.info("%s load into %s", settings.strategy, settings.warehouse)
    warehouse = Store(spark, settings.warehouse)
    if settings.strategy == "API":
        return sync_catalog(
            warehouse, read_for_parsing(spark, API_RESPONSES, *settings.sources)
        )

    snapshot = Store(spark, settings.snapshot)
    if settings.strategy == "DOWNLOAD":
        land_snapshot(snapshot, settings.delivery)
    if snapshot.folders(CARD_FEED):
        return load_feed(warehouse, snapshot.read(CARD_FEED))
    return load_dump(warehouse, settings.snapshot)
