"""Streaming job base class and helpers: file source, checkpointing and exactly-once totals."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.errors import ConfigurationError
from martforge.session import create_literal_df
from martforge.sources.schemas import Schema, as_ddl
from martforge.sources.tables import Table

_NO_BATCH_ID = -1


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``location``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, so ``process``
    must be idempotent.
    """

    spark: SparkSession
    location: str

    schema: ClassVar[Schema]

    @property
    @abstractmethod
    def table(self) -> Table:
        """The job's main output table."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start streaming from ``landing_dir``.

        ``every`` is a trigger interval such as '1 minute'. Without it, the query processes the
        available files and stops.
        """
        reader = self.spark.readStream.schema(as_ddl(self.schema))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one.
        stream_df = reader.option("maxFileAge", "36500d").parquet(
            landing_dir, recursiveFileLookup=True
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(self.process).start()

    def drain(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that arrived since the last run, and return the result."""
        self.start(landing_dir, files_per_batch).awaitTermination()
        if not self.table.exists():
            self.process(
                create_literal_df(self.spark, [], as_ddl(self.schema)), _NO_BATCH_ID
            )
        return self.result()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's commit metadata records ``batch_id`` as its last batch."""
    last_batch_id = table.notes.get("batch_id")
    if last_batch_id is not None and last_batch_id > batch_id:
        raise ConfigurationError(
            f"{table.location} is ahead of the stream's checkpoint"
        )
    return last_batch_id == batch_id


def add_to_totals(table: Table, deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table's totals plus ``deltas_df``, summing each non-key column by ``keys``."""
    sum_exprs = [
        F.sum(column).cast(spark_type).alias(column)
        for column, spark_type in deltas_df.dtypes
        if column not in keys
    ]
    if table.exists():
        deltas_df = deltas_df.unionByName(table.read().select(*deltas_df.columns))
    return deltas_df.groupBy(*keys).agg(*sum_exprs)
