"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently; see
``bin_packing``. A pool produces thousands of sequences, of which about one is partially filled.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcase.llm.bin_packing import best_fit_decreasing, improve_packing
from flightcase.llm.tokens import ID_TYPE, TextEncoder
from flightcase.llm.workers import (
    limit_arrow_batch_size,
    release_unused_memory,
    configure_worker_memory,
)

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_PIECES_PER_BATCH = 1000
# Per-piece overhead, in equivalent bytes of text, used when sizing the pools.
_BYTES_PER_PIECE = 256


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    pool_bytes: int = 2**24,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece, with ``doc_id``, ``piece``, ``start``, ``length``, ``ids``,
    ``sequence_id`` and ``offset``. ``ids`` holds little-endian unsigned 32-bit integers.

    ``end_id`` is appended to each document, so a null or empty text is one token long. A document
    longer than ``capacity`` is split into pieces of that length plus a remainder. The pieces of a
    sequence are contiguous from offset 0; sequence ids are unique but not consecutive. Every row is
    packed, even if its id is null or duplicated. A task holds the pieces for about ``pool_bytes``
    of text in memory at a time.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    total_bytes = texts.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + _BYTES_PER_PIECE)
    ).first()[0]
    n_pools = math.ceil((total_bytes or 1) / pool_bytes)
    n_partitions = min(
        n_pools, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        _tokenize_and_split(texts, tokenizer_path, capacity, end_id)
        .withColumn(
            "pool",
            F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(n_pools)).cast("int"),
        )
        .repartitionById(
            n_partitions, "pool"
        )  # Avoid skew from pools hashing to one partition
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, capacity),
            f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
        )
    )


def _tokenize_and_split(
    texts: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = texts.sparkSession.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            release_unused_memory()  # An earlier job's encoder may still be in memory
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"]
            )
        return tokenizer_bc.value["encoder"]

    def to_record_batch(pieces: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*pieces), _PIECE_TYPES)
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        configure_worker_memory()
        pieces = []
        for batch in batches:
            encoded = get_encoder().encode(batch["text"])
            for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids = np.append(text_ids, end_id).astype(ID_TYPE)
                for piece_index, start in enumerate(range(0, len(ids), capacity)):
                    piece_ids = ids[start : start + capacity]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_ids),
                            piece_ids.tobytes(),
                        )
                    )
                if len(pieces) >= _PIECES_PER_BATCH:
                    yield to_record_batch(pieces)
                    pieces = []
        if pieces:
            yield to_record_batch(pieces)
        release_unused_memory()

    return limit_arrow_batch_size(texts).mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    release_unused_memory()  # Free memory left by the tokenizer or the previous pool
    # Sorting makes the result independent of the input row order.
    sort_indices = pc.sort_indices(
        pool, [(name, "ascending") for name in pool.column_names]
    )
    lengths = pool["length"].take(sort_indices).to_pylist()
    assignments = np.zeros((2, len(lengths)), np.int64)
    sequences = improve_packing(
        best_fit_decreasing(lengths, capacity), lengths, capacity
    )
    for sequence_id, piece_indices in enumerate(
        sequences, pool["pool"][0].as_py() << 32
    ):
        offset = 0
        for piece_index in piece_indices:
            assignments[:, piece_index] = sequence_id, offset
            offset += lengths[piece_index]
    sequence_ids, offsets = assignments[:, np.argsort(sort_indices.to_numpy())]
    packed = pool.drop_columns("pool").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets))
