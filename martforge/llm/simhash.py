"""Near-duplicate detection with SimHash (Charikar, 2002), grouping by Hamming distance.

If the bits that vary within a bucket are split into ``radius + 1`` bands, any two fingerprints
within the radius match on at least one band. Starting from a single bucket of all distinct
fingerprints, oversized buckets are split this way until none remain, so no match is missed and no
task gets a large bucket. Comparisons are bit-sliced and emit at most one edge per bucket member.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
counts as one shingle. Null texts and texts with no words have fingerprint zero and are matched
normally. Duplicate rows and null ids are also grouped normally. Long texts are not truncated.
Empty input returns no rows, and other columns are ignored regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from martforge.errors import ConfigurationError
from martforge.llm.bit_slices import find_component_roots
from martforge.llm.corpus import document_key, join_decisions
from martforge.llm.tasks import TextBlock, map_texts
from martforge.operators.graphs import connected_components
from martforge.operators.joins import join_lookup, join_skewed
from martforge.operators.rows import union_all
from martforge.sources.scratch import materialize

# The largest batch whose per-bit counts cannot overflow uint16.
_SHINGLES_PER_BATCH = (1 << 16) - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching up to Hamming distance ``radius``.

    ``bucket_size`` limits the comparison cost per bucket and does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    bucket_size: int = 2048

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.bucket_size < 2**self.radius
        ):
            raise ConfigurationError(
                f"{self} needs a word per shingle and 2**radius per bucket"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

        ``component_id`` is the minimum id in the group, and is null only if all its ids are null.
        """
        return self._grouped(docs).select(
            "key.doc_id",
            lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
            col("leader.doc_id").alias("component_id"),
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per group, keeping the minimum id and all columns."""
        is_canonical = (col("key") == col("leader")).alias("stays")
        key_counts = self._grouped(docs).groupBy("key", is_canonical).count()
        decisions = materialize(
            key_counts.filter("NOT stays OR count > 1").drop("count")
        )
        joined = join_decisions(docs, document_key(), decisions)
        deduplicated = joined.filter(col("stays").isNull())
        if not decisions.filter("stays").isEmpty():
            deduplicated = deduplicated.unionByName(
                joined.filter("stays").dropDuplicates(["key"])
            )
        return deduplicated.select("doc.*")

    def fingerprint(self, text: bytes) -> int:
        """Compute the fingerprint as the strict bitwise majority of the shingles' XXH64 hashes."""
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(self.seed))
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(batch)
        return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``src``, ``dst`` edges between distinct fingerprints.

        They form the same connected components as the full set of pairs within the radius.
        """
        bucketed = (
            self._buckets(fingerprints)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        return bucketed.mapInArrow(self._link_buckets, "src long, dst long")

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and its group's canonical key (``leader``)."""

        def compute_fingerprints(texts: TextBlock) -> pa.Array:
            return pa.array(
                np.fromiter(map(self.fingerprint, texts), np.uint64).view(np.int64)
            )

        df = map_texts(
            docs,
            col("text"),
            [document_key()],
            compute_fingerprints,
            "fingerprint long",
        )
        df = materialize(df)
        # Represent each fingerprint by its first row, ordering null ids last.
        first_row = F.min(struct(isnull("key.doc_id").alias("last"), "key"))
        row_count = count("*")
        fingerprints = df.groupBy("fingerprint").agg(
            first_row.alias("first"), row_count.alias("rows")
        )
        fingerprints = materialize(fingerprints)
        components = connected_components(self.links(fingerprints))
        duplicates = materialize(
            fingerprints.join(components, col("fingerprint") == col("node"), "left")
            .filter("rows > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint", "first", "coalesce(component, fingerprint) AS component"
            )
        )
        canonical_keys = duplicates.groupBy("component").agg(
            F.min("first")["key"].alias("leader")
        )
        lookup = join_skewed(duplicates, canonical_keys, ["component"]).select(
            "fingerprint", "leader"
        )
        df = join_skewed(df, lookup, ["fingerprint"], "left")
        return df.select(
            "key", "fingerprint", coalesce("leader", "key").alias("leader")
        )

    def _buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``bucket``, ``fingerprint`` rows where any pair within the radius shares a bucket."""
        fingerprint = col("fingerprint")
        mask = col("mask")
        varying_bits = (
            bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying")
        )
        # Materialize, or Spark would plan the join on a constant bucket as a nested loop join.
        bucketed = materialize(
            fingerprints.select(lit(0).cast("long").alias("bucket"), fingerprint)
        )
        finalized = []
        while True:
            bucket_stats = bucketed.groupBy("bucket").agg(
                count("*").alias("size"), varying_bits
            )
            oversized = bucket_stats.filter(col("size") > self.bucket_size)
            oversized = materialize(
                oversized.select("bucket", self._masks().alias("masks"))
            )
            if oversized.isEmpty():
                return union_all([*finalized, bucketed])
            with_masks = join_lookup(bucketed, oversized, ["bucket"])
            finalized.append(with_masks.filter(col("masks").isNull()).drop("masks"))
            exploded = with_masks.select(
                "bucket", fingerprint, explode("masks").alias("mask")
            )
            sub_bucket = xxhash64("bucket", mask, fingerprint.bitwiseAND(mask))
            bucketed = materialize(
                exploded.select(sub_bucket.alias("bucket"), fingerprint)
            )

    def _masks(self) -> Column:
        """Distribute the ``varying`` bits round-robin across ``radius + 1`` band masks."""
        varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
        band_bits = (
            f"filter({varying_bits}, (bit, turn) -> turn % {self.radius + 1} = part)"
        )
        mask = f"aggregate({band_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
        return expr(f"transform(sequence(0, {self.radius}), part -> {mask})")

    def _link_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for buckets, values in _rebatch_by_bucket(batches):
            bucket_ends = np.searchsorted(buckets, buckets, side="right")
            roots = values[
                find_component_roots(values.view(np.uint64), bucket_ends, self.radius)
            ]
            yield pa.record_batch(
                {"src": roots[roots != values], "dst": values[roots != values]}
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Realign bucket-sorted batches on bucket boundaries, as 2 x N (bucket, fingerprint) arrays."""
    pending = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(pending[0], pending[0, -1])
        yield pending[:, :last_bucket_start]
        pending = pending[:, last_bucket_start:]
    yield pending
