"""SparkSession setup and shared job utilities."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, which converting wide tables would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    app_name: str = "martforge", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Query results do not depend on them."""
    conf = SparkConf().setAll(list({**SESSION_DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes. No data is read."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few driver-side rows, e.g. metadata."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Every action runs even if another fails; the first failure is raised after all have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
