"""Spark session configuration, checkpointing and shared scratch storage."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

FILE_OPEN_COST = "spark.sql.files.openCostInBytes"

# Static configs that can only be set at application startup.
STARTUP_SETTINGS = {
    # Each sort and aggregation zeroes an initial memory page per task, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Cluster and user settings take precedence over these defaults. They do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    FILE_OPEN_COST: "64k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CONTEXTS_WITH_LIBRARY: WeakSet = WeakSet()


def build_session(
    app_name: str = "lakewarden", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_default(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a session config, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def balance_file_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost so input partitions reflect actual file sizes.

    Spark's default open cost is 4 MB per file. With thousands of small runs, this inflates the
    split size until all files of a large run are packed into a single task.
    """
    return session_default(spark, FILE_OPEN_COST, DEFAULT_SETTINGS[FILE_OPEN_COST])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder. On a cluster the other machines could
    not see it, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="lakewarden-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    checkpoint_root(rows.sparkSession)
    with balance_file_scans(rows.sparkSession):
        return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was imported from an archive passed via --py-files.
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{scratch_path(spark, package_dir.name)}.zip"
    )
    with closing(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    ) as stream:
        stream.write(buffer.getvalue())
    spark.sparkContext.addPyFile(path.toUri().toString())
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
