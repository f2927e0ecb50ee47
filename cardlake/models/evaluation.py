"""Model evaluation metrics on held-out data, compared with a naive baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql.functions import lit

from cardlake.schemas import text
from cardlake.sources.store import Store
from cardlake.tables import Table

log = logging.getLogger(__name__)

MODEL_METRICS = Table(
    "model_metrics",
    {
        **text("model", "metric"),
        "value": "double",
        "baseline": "double",
        "n_test": "bigint",
        "measured_at": "timestamp",
    },
)


@dataclass(frozen=True)
class Evaluation:
    """A single metric for a model. ``value`` and ``baseline`` are ``None`` if the test set is empty."""

    model: str
    metric: str
    value: float | None
    baseline: float | None
    n_test: int

    def record(self, store: Store) -> None:
        """Log the result and append it to the ``MODEL_METRICS`` table."""
        log.info("%s", self)
        columns = {
            name: lit(value).cast(MODEL_METRICS.fields[name])
            for name, value in vars(self).items()
        }
        store.append(
            MODEL_METRICS,
            store.spark.sql("SELECT current_timestamp() AS measured_at").withColumns(
                columns
            ),
        )
