"""Pack tokenized documents into training sequences with minimal padding.

Each document is split into full windows and one remainder. A packing plan is computed by minimum
bin slack from the histogram of piece lengths, which has at most ``capacity`` rows. Each piece is
then joined to its slot in the plan by its length and its index among pieces of that length.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from martforge.llm.bin_slack import Slot, plan_windows
from martforge.llm.corpus import document_id
from martforge.llm.tasks import (
    Blocks,
    to_binary_array,
    map_blocks,
    lengths_to_offsets,
    ranges,
)
from martforge.llm.tokens import ENCODING_BLOCK_BYTES, Vocabulary
from martforge.session import create_literal_df, get_shuffle_partitions
from martforge.sources.scratch import materialize

# Approximate per-row shuffle overhead, in tokens, on top of the row's own tokens.
_ROW_COST = 32


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, max_slack: int = 16
) -> DataFrame:
    """Split documents into pieces and assign each piece to a position in a sequence.

    A piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its token ``ids`` as bytes in the vocabulary's dtype, a ``sequence_id`` and its
    ``offset`` in that sequence. Sequences are numbered from 0 and have no gaps. All but the last
    are within ``max_slack`` tokens of capacity; a remainder is split further only if no
    combination of whole pieces achieves that.

    All rows are packed, including duplicates and rows with a null id. A null or empty text encodes
    to just the end token, and a long text spans as many sequences as needed. Pieces of equal length
    are assigned in storage order. Empty input returns no rows, and other columns are ignored.
    """
    schema = "doc_id long, start long, origin long, doc_tokens long, ids binary"
    split_blocks = partial(_split_into_pieces, vocabulary, capacity)
    pieces_df = map_blocks(
        docs, col("text"), [document_id()], split_blocks, schema, ENCODING_BLOCK_BYTES
    )
    pieces_df = materialize(pieces_df.withColumn("row", monotonically_increasing_id()))
    length_counts = dict(pieces_df.groupBy("origin").count().collect())
    slot_schema = ", ".join(f"{name} long" for name in Slot._fields)
    slots_df = create_literal_df(
        docs.sparkSession, plan_windows(length_counts, capacity, max_slack), slot_schema
    )

    itemsize = vocabulary.dtype.itemsize
    return (
        _number_pieces_by_length(pieces_df, length_counts)
        .join(broadcast(slots_df), "origin")
        .filter("number >= first AND number < end")
        .withColumn("turn", expr("turn + number - first"))
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "length",
            f"substring(ids, int(skip) * {itemsize} + 1, int(length) * {itemsize}) AS ids",
            "doc_tokens",
            "sequence + turn DIV uses AS sequence_id",
            "offset + turn % uses * length AS offset",
        )
    )


def with_checksums(pieces_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids_crc32``, the checksum of a piece's token ids as little-endian 32-bit integers."""
    dtype = vocabulary.dtype

    @arrow_udf("long")
    def compute_checksums(values: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_buffer(), dtype).astype("<u4") for ids in values
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return pieces_df.withColumn("ids_crc32", compute_checksums("ids"))


def assemble_sequences(
    pieces_df: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, piece ``offsets`` and ``padding``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    length, parts = F.sum("length"), col("parts")
    padding = when(bit_count(length) == 1, 0).otherwise(capacity - length)
    pad_buffer = lit(np.full(capacity, pad_id, vocabulary.dtype).tobytes())
    pad_bytes = substring(
        pad_buffer, 1, col("padding").cast("int") * vocabulary.dtype.itemsize
    )
    ids = aggregate(parts["ids"], lit(b""), lambda acc, part: concat(acc, part))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        padding.alias("padding"),
    )
    return sequences_df.select(
        "sequence_id",
        concat(ids, pad_bytes).alias("ids"),
        parts["offset"].alias("offsets"),
        "padding",
    )


def _split_into_pieces(
    vocabulary: Vocabulary, capacity: int, blocks: Blocks
) -> Iterator[pa.RecordBatch]:
    for batch, texts in blocks:
        ids, offsets = vocabulary.encode(texts)
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
        starts = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "origin": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


def _number_pieces_by_length(
    pieces_df: DataFrame, length_counts: dict[int, int]
) -> DataFrame:
    """Add ``number``, each piece's zero-based index among pieces of the same length.

    To avoid skew, frequent lengths are salted into buckets (``lane``) a quarter the size of an
    average partition. With ``n`` shuffle partitions there are at most ``capacity + 4n`` buckets,
    regardless of corpus size.
    """
    spark = pieces_df.sparkSession
    costs = {
        length: count * (length + _ROW_COST) for length, count in length_counts.items()
    }
    bucket_cost = sum(costs.values()) / (4 * get_shuffle_partitions(spark))
    bucket_counts = [
        (length, math.ceil(cost / bucket_cost)) for length, cost in costs.items()
    ]
    bucket_counts_df = broadcast(
        create_literal_df(spark, bucket_counts, "origin long, lanes long")
    )
    salted_df = pieces_df.join(bucket_counts_df, "origin")
    salted_df = salted_df.withColumn("lane", pmod(xxhash64("row"), "lanes"))

    running_counts, offsets = Counter(), []
    for length, bucket, count in sorted(
        salted_df.groupBy("origin", "lane").count().collect()
    ):
        offsets.append((length, bucket, running_counts[length]))
        running_counts[length] += count
    offsets_df = broadcast(
        create_literal_df(spark, offsets, "origin long, lane long, before long")
    )
    row_number = F.row_number().over(
        Window.partitionBy("origin", "lane").orderBy("row")
    )
    return salted_df.join(offsets_df, ["origin", "lane"]).withColumn(
        "number", col("before") + row_number - 1
    )
