"""Scratch storage in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from skypass.session import session_settings
from skypass.sources.parquet import store, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materialize = Callable[[DataFrame, str], DataFrame]

# A table's shuffle files are no longer needed once it is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="skypass-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory. Only local sessions fall back to a temporary directory."""
    return f"{_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager within which each write deletes its shuffle files as soon as it completes."""
    return session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


def _materialize_at(df: DataFrame, path: str, adaptive: bool = True) -> DataFrame:
    with shuffle_cleanup(df.sparkSession):
        return store(df, path, adaptive=adaptive)


def materialize(df: DataFrame, label: str, adaptive: bool = True) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the checkpoint directory and reading it back.

    See :func:`skypass.sources.parquet.write_table` for ``adaptive``.
    """
    return _materialize_at(df, new_scratch_path(df.sparkSession, label), adaptive)


@contextmanager
def temporary_tables(
    spark: SparkSession, adaptive: bool = True
) -> Iterator[Materialize]:
    """Yield a function like :func:`materialize` whose tables are readable only within the ``with`` block.

    The tables are written to a dedicated directory, which is deleted on exit to free disk space.
    """
    temp_dir = new_scratch_path(spark, "temporary")
    try:
        yield lambda df, label: _materialize_at(
            df, f"{temp_dir}/{label}-{uuid.uuid4().hex}", adaptive
        )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class AppendableTable:
    """An append-only scratch table. Plans built on ``rows`` also see rows that are appended later.

    This lets a loop reuse one plan, which matters because building a plan with the orbit models takes seconds.
    """

    def __init__(self, first: DataFrame, label: str):
        self._path = new_scratch_path(first.sparkSession, label)
        self.rows = store(first, self._path)

    def append(self, df: DataFrame) -> None:
        """Append rows with the same columns and refresh the table's file listing."""
        write_table(df.select(*self.rows.columns), self._path, append=True)
        catalog = self.rows.sparkSession.catalog
        view_name = f"growing_{uuid.uuid4().hex}"
        self.rows.createTempView(view_name)
        catalog.refreshTable(view_name)
        catalog.dropTempView(view_name)
