"""Scratch directories and intermediate results on shared storage that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A stack of previous values per session and config key, with one entry per active override.
_saved_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="skymart-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory under the checkpoint directory, deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/skymart-{label}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


@contextmanager
def folder_until_done(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under `parent`, and delete it only if the block succeeds."""
    fs, path = _get_fs_and_path(spark, f"{parent}/{uuid.uuid4().hex}")
    fs.mkdirs(path)
    yield fs.makeQualified(path).toString()
    fs.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def has_files(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory exists and is non-empty, on any file system Spark can read."""
    fs, path = _get_fs_and_path(spark, directory)
    return fs.exists(path) and fs.listStatusIterator(path).hasNext()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    Like `materialize`, it truncates lineage through shared storage. Each write also cleans up its
    shuffle files immediately, so a long computation only needs enough disk for its largest step.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `rows`. The returned DataFrame is valid until it is released."""
        scratch_dir = create_scratch_dir(self._spark, self._label)
        with session_setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(f"{scratch_dir}/rows", compression=compression)
        stored_df = self._spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
        self._folders[stored_df] = scratch_dir
        return stored_df

    def result(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `rows` if not already stored, and retain them until the application exits."""
        stored_df = rows if rows in self._folders else self.store(rows, compression)
        del self._folders[stored_df]
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the files of tables returned by `store`."""
        for table in tables:
            fs, path = _get_fs_and_path(self._spark, self._folders.pop(table))
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for all threads, until the last overlapping block exits."""
    with _settings_lock:
        _saved_settings.setdefault((spark, key), []).append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(key, _saved_settings[spark, key].pop())


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
