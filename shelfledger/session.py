"""SparkSession creation and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Micro-batches and loop iterations run the same generated code; cache it to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, bind the driver to the loopback interface only.
LOCAL_SETTINGS = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
}

# Streaming state holds every barcode, run event and scan and outgrows the heap, so streams use
# RocksDB unless the session overrides these settings.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark regenerates the plan description after every stage, even if it is never displayed.
    "spark.sql.ui.explainMode": "simple",
}

_settings_lock = Lock()


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set in the session."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    options = dict(STARTUP_SETTINGS)
    if master:
        options["spark.master"] = master
        if master.startswith("local"):
            options.update(LOCAL_SETTINGS)
    options.update(settings or {})
    spark = (
        SparkSession.builder.appName("shelfledger").config(map=options).getOrCreate()
    )
    sc = spark.sparkContext
    defaults = dict(SQL_DEFAULTS)
    if sc.master.startswith("local"):
        # A stream keeps one state store per partition, and 200 are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    spark_conf = sc.getConf()
    for key, value in defaults.items():
        if key not in options and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
