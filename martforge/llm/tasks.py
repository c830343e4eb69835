"""Helpers for running NumPy code on size-limited blocks of text inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from martforge.sources import files
from martforge.sources.scratch import scratch_folder

BLOCK_BYTES = 1 << 20
# A task holds several batches off-heap, and Spark's default is 64 MB per batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TextBlock:
    """Texts concatenated into one array of UTF-8 bytes. Text ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end].tobytes() for start, end in pairwise(self.offsets))


Blocks = Iterator[tuple[pa.RecordBatch, TextBlock]]


def map_blocks(
    df: DataFrame,
    text: Column,
    passthrough_cols: Iterable[Column | str],
    func: Callable[[Blocks], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call ``func`` once per partition with an iterator of (passthrough columns, texts) pairs.

    Null texts are passed as empty texts. A block exceeds ``block_bytes`` by at most one text.
    Sets the session's Arrow batch byte limit to ``BATCH_BYTES`` unless it is already configured.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            block
            for batch in batches
            for block in _split_into_blocks(batch, block_bytes)
        )
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    ship_library(spark.sparkContext)
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES)),
    )
    content = coalesce(text.cast("string"), lit("")).cast("binary")
    return df.select(content.alias("_content"), *passthrough_cols).mapInArrow(
        process_partition, schema
    )


def map_texts(
    df: DataFrame,
    text: Column,
    passthrough_cols: list[Column | str],
    func: Callable[[TextBlock], pa.Array],
    result_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` plus one value per text, computed by ``func``.

    ``result_ddl`` declares the result column as "name type".
    """
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(result_ddl)]
    )

    def process_blocks(blocks: Blocks) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in blocks:
            yield pa.record_batch(
                [*passthrough.columns, func(texts)], names=schema.names
            )

    return map_blocks(df, text, passthrough_cols, process_blocks, schema, block_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at ``offsets``, given in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@cache
def ship_library(context: SparkContext) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("martforge", resources.files("martforge"))]
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    path = f"{scratch_folder(spark)}/martforge-tasks.zip"
    files.create_file_atomically(spark, path, buffer.getvalue())
    context.addPyFile(path)


def _split_into_blocks(batch: pa.RecordBatch, block_bytes: int) -> Blocks:
    content = batch.column(0)
    passthrough = batch.remove_column(0)
    block_ids = TextBlock.of(content).offsets[:-1] // block_bytes
    starts = np.unique(block_ids, return_index=True)[1]
    for start, end in pairwise([*starts, len(content)]):
        yield passthrough.slice(start, end - start), TextBlock.of(content[start:end])
