"""Track when each game's catalog last changed, so that consumers can poll for updates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from cardlake.errors import SettingsError
from cardlake.sources.store import Replace, Store, Write
from cardlake.tables import Table

FRESHNESS = Table("freshness", {"name": "string", "last_updated": "timestamp"})

_CATALOG_CHANGED_KEY = "catalog_changed"

# Commit metadata for every write that changes the catalog. It persists if a job fails before updating the timestamp.
CATALOG_CHANGED = {_CATALOG_CHANGED_KEY: True}


@dataclass(frozen=True)
class FreshnessStamp:
    """The game whose catalog a job updates, and an optional override for the current time."""

    game: str = "cards"
    clock: datetime | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession) -> FreshnessStamp:
        """Read ``spark.cardlake.game`` and ``spark.cardlake.clock``, an ISO timestamp that defaults to UTC."""
        game = spark.conf.get("spark.cardlake.game", cls.game)
        clock = spark.conf.get("spark.cardlake.clock", None)
        try:
            return cls(game, datetime.fromisoformat(clock) if clock else None)
        except ValueError as error:
            raise SettingsError(f"the clock {clock!r} is not an ISO time") from error

    def micros(self) -> int:
        """Return the timestamp in microseconds since the Unix epoch."""
        now = self.clock or datetime.now(timezone.utc)
        return round(now.replace(tzinfo=now.tzinfo or timezone.utc).timestamp() * 10**6)

    def writes(self, warehouse: Store) -> list[Write]:
        """Return the write that upserts the game's timestamp, if the catalog has changed since it was last set."""
        if not warehouse.note(_CATALOG_CHANGED_KEY):
            return []
        updated_row = warehouse.spark.sql(
            "SELECT ?, timestamp_micros(?)", [self.game, self.micros()]
        )
        other_games = warehouse.read(FRESHNESS).filter(col("name") != self.game)
        return [
            Replace(
                FRESHNESS, other_games.union(updated_row), {_CATALOG_CHANGED_KEY: False}
            )
        ]
