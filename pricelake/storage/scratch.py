"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Results read lazily from these folders, so they are left for the cluster's retention to clear.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pricelake.session import run_in_parallel

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    Only local sessions fall back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pricelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", prefix, path)
    return path


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new directory at `path` (a scratch path by default) and read them back.

    The result survives executor loss. It also gives Spark accurate size statistics, so a join
    broadcasts it only if it is below the broadcast threshold and shuffles otherwise.
    """
    spark = rows.sparkSession
    path = path or new_scratch_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Materialize each report to a new `output_dir/<name>` directory and return them by name."""
    spark = next(iter(reports.values())).sparkSession
    writes = [
        partial(materialize, df, f"{output_dir}/{name}") for name, df in reports.items()
    ]
    return dict(zip(reports, run_in_parallel(spark, *writes)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk for reuse within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but disk-only, for data too large for memory. Partitioning is preserved."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
