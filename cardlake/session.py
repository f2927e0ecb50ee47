"""SparkSession setup and the default configuration that the jobs rely on."""

from pyspark.sql import SparkSession

# Have AQE split skewed join partitions even if that requires an extra shuffle.
SKEW_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SESSION_DEFAULTS = {
    **SKEW_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type supports predicate pushdown, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """Apply default config values to a session without overriding any that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session(
    app_name: str = "cardlake", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from ``spark-submit`` or ``config``."""
    startup_config = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=startup_config | (config or {})
    )
    return apply_defaults(builder.getOrCreate(), SESSION_DEFAULTS)
