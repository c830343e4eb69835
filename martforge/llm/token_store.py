"""Token ids stored as raw binary shards, with a minimal perfect hash from document keys to offsets.

    manifest.json        the token dtype and ordered lists of the files below; written last
    <load>/*.ids         raw little-endian token ids, sorted by ascending ``doc_id``
    <load>/*.index       one index partition: its pilots, then one ``_INDEX_ENTRY_DTYPE`` per slot
    <load>/keys          the keys as Parquet, since the index stores only their fingerprints

The key is (``doc_id``, ``copy``), where ``copy`` numbers the rows sharing an id from 0, so every
row is stored and retrievable. Null ids sort first, and rows with the same id are ordered by text
hash. A null or empty text is stored as just the end-of-document token, and texts are never
truncated. Empty input produces an empty store. Other columns are ignored regardless of their names.

Each task attempt writes uniquely named files, and the manifest lists only the files from attempts
that Spark accepted. Executors access the location through ``pyarrow.fs``.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    xxhash64,
)
from xxhash import xxh64_intdigest

from martforge.errors import ConcurrentWriteError, ConfigurationError
from martforge.llm.corpus import document_id, or_empty
from martforge.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from martforge.llm.tasks import (
    Blocks,
    to_binary_array,
    map_blocks,
    lengths_to_offsets,
    ship_library,
)
from martforge.llm.tokens import ENCODING_BLOCK_BYTES, Vocabulary
from martforge.session import create_literal_df, get_shuffle_partitions
from martforge.sources import files
from martforge.sources.scratch import staged

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)
# Each key is hashed twice, prefixed with a different salt each time, using Spark's fixed seed.
_KEY_HASHES = {"spread": 1, "fingerprint": 2}
_SPARK_SEED = 42
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store.

    Each shard has a ``file`` and a ``start`` offset. Each index partition in ``parts`` has a
    ``file`` and a key count (``keys``).
    """

    location: str
    load: str
    dtype: str
    shards: list[dict]
    parts: list[dict | None]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        location: str,
        keys_per_part: int = 250_000,
    ) -> "TokenStore":
        """Tokenize all rows into a new store. Raise if the location already contains one."""
        spark = docs.sparkSession
        manifest_path = f"{location}/manifest.json"
        if any(files.glob(spark, manifest_path)):
            raise ConfigurationError(f"{location} already holds a token store")
        load_id = uuid.uuid4().hex
        folder = files.make_folder(spark, f"{location}/{load_id}")

        # Break ties by input partition id so heavily duplicated rows do not skew one partition.
        sort_keys = col("doc_id"), xxhash64("text"), col("reader")
        input_partition = spark_partition_id().alias("reader")
        texts = docs.select(
            document_id(), or_empty("text").alias("text"), input_partition
        )
        texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        schema = "doc_id long, copy long, offset long, n_tokens long, file string"
        write_shard = partial(_write_shard, vocabulary, folder)
        metadata = map_blocks(
            texts, col("text"), ["doc_id"], write_shard, schema, ENCODING_BLOCK_BYTES
        )
        with staged(metadata) as staged_metadata:
            shards, entries = _combine_shard_metadata(staged_metadata)
            entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
            parts = _write_index(
                entries,
                folder,
                max(math.ceil(staged_metadata.count() / keys_per_part), 1),
            )
        manifest = {
            "load": load_id,
            "dtype": vocabulary.dtype.str,
            "shards": shards,
            "parts": parts,
        }
        if not files.create_text(spark, manifest_path, json.dumps(manifest)):
            raise ConcurrentWriteError(f"another job wrote a token store to {location}")
        return cls(folder.removesuffix(f"/{load_id}"), **manifest)

    @classmethod
    def open(cls, location: str) -> "TokenStore":
        """Open the store at a URI or absolute path. No Spark session is required."""
        with _open_input_file(f"{location}/manifest.json") as manifest_file:
            return cls(location, **json.loads(manifest_file.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found.

        A lookup takes at most three small reads, regardless of store size.
        """
        hashes = [_hash_key(salt, doc_id, copy) for salt in _KEY_HASHES.values()]
        key = np.array([hashes], np.uint64)
        partition_hash, fingerprint = key.view(np.int64)[0]
        if not (part := self.parts[partition_hash % len(self.parts)]):
            return None
        num_keys = part["keys"]
        with self._file(part) as index_file:
            pilot = _read_array(
                index_file, PILOT_DTYPE, compute_buckets(key, num_keys)[0], 1
            )
            slot = compute_slots(key, pilot, num_keys)[0]
            (entry,) = _read_array(
                index_file,
                _INDEX_ENTRY_DTYPE,
                slot,
                1,
                skip=bucket_count(num_keys) * PILOT_DTYPE.itemsize,
            )
        if entry["fingerprint"] != fingerprint:
            return None
        with self._file(self.shards[entry["shard"]]) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.dtype), entry["offset"], entry["n_tokens"]
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.location}/{self.load}/keys")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up keys in bulk through the index, omitting any that are not found.

        The result has ``doc_id``, ``copy``, ``start`` (the document's global token offset),
        ``n_tokens``, and ``ids`` as little-endian 32-bit integers. If ``keys`` has no ``copy``
        column, the first row for each id is fetched.
        """
        ship_library(keys.sparkSession.sparkContext)
        copy = col("copy") if "copy" in keys.columns else lit(0)
        keys = keys.select(document_id(), copy.cast("long").alias("copy"))
        hashed_keys = _with_hash_partition(keys, len(self.parts))
        schema = "doc_id long, copy long, shard long, offset long, n_tokens long"
        entries = _map_batches_by_file(
            hashed_keys, "part", "spread", len(self.parts), self._locate, schema
        )
        schema = "doc_id long, copy long, start long, n_tokens long, ids binary"
        return _map_batches_by_file(
            entries, "shard", "offset", len(self.shards), self._read_documents, schema
        )

    def _locate(
        self, part_batches: Iterator[tuple[int, pa.RecordBatch]]
    ) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_part(part_id: int) -> tuple[np.ndarray, np.ndarray]:
            num_keys = self.parts[part_id]["keys"]
            with self._file(self.parts[part_id]) as index_file:
                pilots = _read_array(index_file, PILOT_DTYPE, 0, bucket_count(num_keys))
                return pilots, _read_array(
                    index_file, _INDEX_ENTRY_DTYPE, 0, num_keys, skip=pilots.nbytes
                )

        for part_id, batch in part_batches:
            if self.parts[part_id]:
                (pilots, table), keys = load_part(part_id), _stack_key_hashes(batch)
                entries = table[
                    compute_slots(
                        keys, pilots[compute_buckets(keys, len(table))], len(table)
                    )
                ]
                result = batch.select(["doc_id", "copy"])
                for name in ("shard", "offset", "n_tokens"):
                    result = result.append_column(
                        name, pa.array(entries[name].astype(np.int64))
                    )
                yield result.filter(
                    entries["fingerprint"] == batch["fingerprint"].to_numpy()
                )

    def _read_documents(
        self, shard_batches: Iterator[tuple[int, pa.RecordBatch]]
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, entries in shard_batches:
            shard, dtype = self.shards[shard_id], np.dtype(self.dtype)
            batch_ids = (
                lengths_to_offsets(entries["n_tokens"].to_numpy())[:-1]
                // _IDS_PER_BATCH
            )
            with self._file(shard) as shard_file:
                for _, batch in _split_by_sorted_key(entries, batch_ids):
                    starts, lengths = (
                        batch["offset"].to_numpy(),
                        batch["n_tokens"].to_numpy(),
                    )
                    chunks = [
                        _read_array(shard_file, dtype, *span)
                        for span in _merge_adjacent_ranges(starts, lengths)
                    ]
                    token_ids = np.concatenate(chunks, dtype="<u4")
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            "copy": batch["copy"],
                            "start": shard["start"] + starts,
                            "n_tokens": lengths,
                            "ids": to_binary_array(
                                token_ids, lengths_to_offsets(lengths)
                            ),
                        }
                    )

    def _file(self, manifest_entry: dict) -> pa.NativeFile:
        return _open_input_file(f"{self.location}/{self.load}/{manifest_entry['file']}")


def _write_shard(
    vocabulary: Vocabulary, folder: str, blocks: Blocks
) -> Iterator[pa.RecordBatch]:
    if (first_block := next(blocks, None)) is None:
        return
    file_name = _generate_file_name(TaskContext.get().partitionId(), "ids")
    tokens_written, prev_id, copy = 0, None, -1
    with _open_output_stream(f"{folder}/{file_name}") as shard_file:
        for batch, texts in chain([first_block], blocks):
            token_ids, offsets = vocabulary.encode(texts)
            shard_file.write(token_ids)
            copy_numbers = []
            for doc_id in batch["doc_id"].to_pylist():
                prev_id, copy = doc_id, copy + 1 if doc_id == prev_id else 0
                copy_numbers.append(copy)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "copy": copy_numbers,
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(file_name, len(texts)),
                }
            )
            tokens_written += len(token_ids)


def _combine_shard_metadata(metadata: DataFrame) -> tuple[list[dict], DataFrame]:
    """Assign shard ids, one per task, and continue ``copy`` numbering across shard boundaries."""
    shard_stats = metadata.groupBy("file").agg(
        F.sum("n_tokens"),
        min_by("doc_id", "offset"),
        max_by("doc_id", "offset"),
        max_by("copy", "offset") + 1,
    )
    shards = []
    boundaries = []
    start = 0
    prev_id = None
    prev_copies = 0
    for file_name, num_tokens, first_id, last_id, last_copies in sorted(
        shard_stats.collect()
    ):
        copy_offset = prev_copies if first_id == prev_id else 0
        boundaries.append((file_name, len(shards), first_id, copy_offset))
        shards.append({"file": file_name, "start": start})
        start += num_tokens
        prev_id = last_id
        prev_copies = last_copies + (copy_offset if last_id == first_id else 0)
    schema = "file string, shard long, first_id long, earlier long"
    entries = metadata.join(
        broadcast(create_literal_df(metadata.sparkSession, boundaries, schema)), "file"
    )
    return shards, entries.withColumn(
        "copy", expr("copy + if(doc_id <=> first_id, earlier, 0)")
    )


def _write_index(entries: DataFrame, folder: str, num_parts: int) -> list[dict | None]:
    """Write one file per non-empty index partition and return the manifest entries.

    Keys are unique, so hashing distributes them evenly. An empty partition's entry is None.
    """

    def write_part(rows: pa.Table) -> pa.Table:
        keys = _stack_key_hashes(rows)
        num_keys = rows.num_rows
        part_id = rows["part"][0].as_py()
        pilots = find_pilots(keys)
        table = np.zeros(num_keys, _INDEX_ENTRY_DTYPE)
        slots = compute_slots(keys, pilots[compute_buckets(keys, num_keys)], num_keys)
        for field in _INDEX_ENTRY_DTYPE.names:
            table[field][slots] = rows[field].to_numpy()
        file_name = _generate_file_name(part_id, "index")
        with _open_output_stream(f"{folder}/{file_name}") as index_file:
            index_file.write(pilots.tobytes() + table.tobytes())
        return pa.table({"part": [part_id], "file": [file_name], "keys": [num_keys]})

    by_part = (
        _with_hash_partition(entries, num_parts)
        .select("part", "spread", *_INDEX_ENTRY_DTYPE.names)
        .groupBy("part")
    )
    written_parts = by_part.applyInArrow(
        write_part, "part long, file string, keys long"
    ).collect()
    parts_by_id = {
        part_id: {"file": file_name, "keys": num_keys}
        for part_id, file_name, num_keys in written_parts
    }
    return [parts_by_id.get(part_id) for part_id in range(num_parts)]


def _with_hash_partition(keys: DataFrame, num_parts: int) -> DataFrame:
    def hash_with_salt(salt: int) -> Column:
        return xxhash64(lit(salt).cast("long"), "doc_id", "copy")

    hashed_keys = keys.withColumns(
        {name: hash_with_salt(salt) for name, salt in _KEY_HASHES.items()}
    )
    return hashed_keys.withColumn("part", pmod("spread", lit(num_parts)))


def _hash_key(*values: int | None) -> int:
    """Reproduce Spark's ``xxhash64`` for 64-bit integers, returning an unsigned value."""
    result = _SPARK_SEED
    for value in values:
        if value is not None:
            result = xxh64_intdigest(
                int(value).to_bytes(8, "little", signed=True), result
            )
    return result


def _stack_key_hashes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in _KEY_HASHES]).view(
        np.uint64
    )


def _map_batches_by_file(
    df: DataFrame,
    file_col: str,
    sort_col: str,
    num_files: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Partition by ``file_col`` and pass ``func`` (file id, batch) pairs, one file per batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            group
            for batch in batches
            for group in _split_by_sorted_key(batch, batch[file_col].to_numpy())
        )

    num_partitions = max(min(num_files, get_shuffle_partitions(df.sparkSession)), 1)
    partitioned = df.repartitionById(num_partitions, col(file_col).cast("int"))
    return partitioned.sortWithinPartitions(file_col, sort_col).mapInArrow(
        process_partition, schema
    )


def _split_by_sorted_key(
    batch: pa.RecordBatch, sorted_keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    unique_keys, starts = np.unique(sorted_keys, return_index=True)
    for key, (start, end) in zip(unique_keys, pairwise([*starts, len(sorted_keys)])):
        yield int(key), batch.slice(start, end - start)


def _merge_adjacent_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Merge adjacent ranges into (start, length) pairs that each take a single read."""
    group_starts = np.flatnonzero(
        np.insert(starts[1:] != (starts + lengths)[:-1], 0, True)
    )
    return zip(starts[group_starts], np.add.reduceat(lengths, group_starts))


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    content = file.read_at(
        int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, count)


def _generate_file_name(partition_id: int, extension: str) -> str:
    return f"{partition_id:08d}-{uuid.uuid4().hex[:12]}.{extension}"


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to an Arrow file system and path.

    Spark leaves characters such as spaces unescaped in URIs, but Arrow needs them percent-encoded.
    """
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, "/:@")
    )


def _open_input_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve_location(location)
    return file_system.open_input_file(path)


def _open_output_stream(location: str) -> pa.NativeFile:
    file_system, path = _resolve_location(location)
    return file_system.open_output_stream(path, compression=None)
