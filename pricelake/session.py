"""SparkSession configuration and execution helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from types import ModuleType
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_PARALLEL_ACTIONS = 8

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Boosting runs thousands of small stages, each allocating a full block for its task binary.
    "spark.broadcast.blockSize": "512k",
}

# Cluster and caller settings take precedence over these defaults.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON compresses about 20x, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The streaming jobs never drop late rows, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` to use the value from `spark-submit`."""
    builder = SparkSession.builder.appName("pricelake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in _SQL_DEFAULTS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _SQL_DEFAULTS[key])
    configure_session(spark)
    return spark


def configure_session(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects. This is the only setting that results depend on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], T], at_once: int = MAX_PARALLEL_ACTIONS
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Blocks until all actions finish, even if one fails. Actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_module_to_executors(module: ModuleType) -> None:
    """Register a module to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(module)
