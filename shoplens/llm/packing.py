"""Packing documents into training sequences of a fixed number of tokens.

Best-fit decreasing puts each document, longest first, where the least room stays free. It runs on
parts of the corpus at once. Dual-feasible functions give each part a number of sequences that no
packing can beat; a part that needs no more is certified and done. Parts with a gap pass on the
documents of their sequences with free room, which are dealt anew among fewer parts and packed
again, for as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.token_ids import ID, tokenizer

CAPACITY = 2048
PART_PIECES = 50_000
PIECE = "piece int, start long, length long, ids_crc32 long"


def cut(n_ids: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole sequences, after a shorter first piece."""
    first = n_ids % capacity or capacity
    starts = [0, *range(first, n_ids, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_ids])]


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """The pieces of every document, which is its ids and ``end_id``; a null text has only that."""
    end = np.array([end_id], dtype=ID).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = tokenizer(vocabulary), ID.itemsize
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                row, piece, starts, lengths, checks = [], [], [], [], []
                for i, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                    ids += end
                    if len(ids) <= capacity * size:  # most documents are one piece
                        cuts, crcs = [(0, len(ids) // size)], [zlib.crc32(ids)]
                    else:
                        cuts = cut(len(ids) // size, capacity)
                        crcs = [zlib.crc32(ids[start * size:(start + n) * size]) for start, n in cuts]
                    row += [i] * len(cuts)
                    piece += range(len(cuts))
                    starts += [start for start, _ in cuts]
                    lengths += [n for _, n in cuts]
                    checks += crcs
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (starts, lengths, checks))],
                    ["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return named.mapInArrow(pieces, f"key {kind}, {PIECE}")


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its place there. Each item goes where the least room stays free."""
    bins, places = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # rooms has bit r set if some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        bins[i], places[i] = chosen, capacity - room
        if left := room - n:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, places


def fewest_bins(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A number of bins that no packing can beat, the best of two families of dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int((counts * sizes).sum()) // capacity)
    for small in range(1, capacity // 2 + 1):  # items over capacity - small fill a bin, those under small are left out
        value = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
        best = max(best, -(-int((counts * value).sum()) // capacity))
    for k in range(1, 21):  # sizes rounded down to k-ths of a bin, unless a (k + 1)-th divides them
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (capacity * k)))
    return best


def _packed(parts: DataFrame, capacity: int) -> DataFrame:
    """Pack each ``part``; ``gap`` is its number of bins beyond the certified one."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["length"].to_numpy()
        bins, places = best_fit_decreasing(lengths, capacity)
        free = capacity - np.bincount(bins, weights=lengths).astype(np.int64)
        return part.assign(bin=bins, offset=places, free=free[bins], gap=len(free) - fewest_bins(lengths, capacity))

    return parts.groupBy("part").applyInPandas(
        pack, "part long, id long, length long, bin long, offset long, free long, gap long"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, part_pieces: int = PART_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    ``pieces`` must give the same rows in the same order whenever it is read, as a table or
    checkpoint does. Ties in length are broken by row order. Repeated rows are packed one by one. An
    empty table gives an empty result.
    """
    numbered = pieces.withColumn("_id", F.monotonically_increasing_id())
    short = numbered.where(F.col("length") < capacity).select(F.col("_id").alias("id"), "length")
    parts = -(-short.count() // part_pieces)
    done, turn, before, todo = [], 0, None, short
    while parts:
        dealt = todo.select(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(parts)).alias("part"), "id", "length")
        packed = _packed(dealt, capacity).withColumn("turn", F.lit(turn)).checkpoint()
        bins = packed.where(F.col("offset") == 0)
        again = (F.col("gap") > 0) & (F.col("free") > 0)
        if before is not None:
            if bins.count() >= before:
                break  # saves nothing, so these pieces stay where they were
            done[-1] = done[-1].where(~again)
        done.append(packed)
        before, todo, turn = bins.where(again).count(), packed.where(again), turn + 1
        if parts == 1:
            break
        parts = -(-todo.count() // part_pieces)  # no part outgrows the memory of a task
    whole = numbered.where(F.col("length") == capacity).select(
        "_id", (-1 - F.col("_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    for packed in done:
        number = (F.col("turn").cast("long") * 2**32 + F.col("part")) * 2**24 + F.col("bin")
        whole = whole.unionByName(packed.select(F.col("id").alias("_id"), number.alias("sequence_id"), "offset"))
    return numbered.join(whole, "_id").drop("_id")


def pack_documents(
    docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Where every piece of every document goes: its ``sequence_id`` and its ``offset`` there.

    Only documents longer than a sequence are cut. A null or empty text is a lone end id. Missing
    and repeated keys are kept as they are. Other columns are not read.
    """
    pieces = tokenized_pieces(docs, vocabulary, key, text, capacity).checkpoint()
    return pack_pieces(pieces, capacity).withColumnRenamed("key", key)
