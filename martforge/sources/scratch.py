"""Persist intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martforge.errors import ConfigurationError
from martforge.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martforge-"))
    return context.getCheckpointDir()


class _ScratchFolder:
    """A uniquely named temporary directory. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession):
        self.path = f"{get_checkpoint_dir(spark)}/martforge-{uuid.uuid4().hex}"
        self._file_system, self._made = files.resolve_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def store(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/rows")
        stored_df = rows.sparkSession.read.schema(rows.schema).parquet(
            f"{self.path}/rows"
        )
        return stored_df.select(*rows.columns) if partition_by else stored_df

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary directory on shared storage that is deleted on application exit."""
    return _ScratchFolder(spark).path


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, keeping the result until application exit.

    Writing Parquet instead of checkpointing gives Spark accurate size statistics for join
    planning and allows column pruning.
    """
    return _ScratchFolder(rows.sparkSession).store(rows, partition_by)


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    folder = _ScratchFolder(rows.sparkSession)
    try:
        yield folder.store(rows, partition_by)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
