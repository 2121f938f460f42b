"""Token ids of a corpus in compressed files that can be read in parallel.

Ids are coded by a range variant of asymmetric numeral systems. Each file row is a segment of whole
documents with one table of id frequencies, shared by all blocks of the segment. A block codes
``LANES`` interleaved streams at once and can be decoded alone: the segment lists the position, the
number of ids and the CRC-32 of each. Segments are rows of Parquet files, so Spark commits them,
retries them and finds them in any store.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.token_ids import ID, tokenizer
from shoplens.session import shared_dir

LANES = 2048
FIRST_LANES = 256  # of files that do not name their number
STEPS = 512
SEGMENT_IDS = 2_000_000
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
SEGMENT = ("part int, segment int, lanes int, first long, keys array<string>, lengths array<long>, symbols binary, frequencies binary, "
           "checkpoints array<struct<position:long,ids:long,crc32:long>>, payload binary")


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to a sum of 2 to ``SCALE_BITS`` and at least 1 each."""
    every = np.bincount(ids)
    symbols = np.flatnonzero(every)
    counts = every[symbols]
    room = (1 << SCALE_BITS) - len(symbols)
    scaled = 1 + counts * room // max(int(counts.sum()), 1)
    scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
    return symbols.astype(ID), scaled.astype(ID)


def encode_block(ranks: np.ndarray, frequency: np.ndarray) -> bytes:
    """Code the ranks of up to ``LANES * STEPS`` ids in the table ``frequency``."""
    f = frequency.astype(np.uint64)
    start = np.concatenate([[0], np.cumsum(f)[:-1]]).astype(np.uint64)
    steps = -(-len(ranks) // LANES)
    grid = np.zeros(steps * LANES, dtype=np.int64)
    grid[:len(ranks)] = ranks
    grid = grid.reshape(steps, LANES)
    state = np.full(LANES, LOW, dtype=np.uint64)
    words, full = np.zeros(grid.shape, dtype=ID), np.zeros(grid.shape, dtype=bool)
    bits, limit = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
    for t in range(steps - 1, -1, -1):
        mine = f[grid[t]]
        full[t] = state >= mine << limit
        words[t] = state & np.uint64(0xFFFFFFFF)
        state = np.where(full[t], state >> np.uint64(32), state)
        state = (state // mine << bits) + state % mine + start[grid[t]]
    return state.tobytes() + words[full].tobytes()


def decode_block(data: bytes, n: int, symbols: np.ndarray, frequency: np.ndarray, lanes: int = LANES) -> np.ndarray:
    """The ``n`` ids of a block of ``lanes`` streams."""
    f = frequency.astype(np.uint64)
    start = np.concatenate([[0], np.cumsum(f)[:-1]]).astype(np.uint64)
    slot = np.repeat(np.arange(len(f)), frequency)
    state = np.frombuffer(data, dtype=np.uint64, count=lanes).copy()
    words = np.frombuffer(data, dtype=ID, offset=8 * lanes)
    steps, at = -(-n // lanes), 0
    ranks = np.zeros((steps, lanes), dtype=np.int64)
    bits, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for t in range(steps):
        place = state & mask
        rank = slot[place]
        ranks[t] = rank
        state = f[rank] * (state >> bits) + place - start[rank]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
        at += len(low)
    return symbols[ranks.ravel()[:n]]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Write the ids of every text, and ``end_id`` after each, to a new folder, by ascending key.

    Missing keys come first, and rows that share a key are in the order of their texts' hashes. A
    null text has only the end id. An empty table gives an empty folder of files.
    """
    end = np.array([end_id], dtype=ID).tobytes()

    def segment(part: int, number: int, first: int, keys: list, texts: list[bytes]) -> dict:
        ids = np.frombuffer(b"".join(texts), dtype=ID)
        symbols, frequency = frequencies(ids)
        rank = np.zeros(int(symbols[-1]) + 1, dtype=np.int64)
        rank[symbols] = np.arange(len(symbols))
        ranks = rank[ids]
        payload, checkpoints, position = [], [], 0
        for at in range(0, len(ids), LANES * STEPS):
            some = slice(at, at + LANES * STEPS)
            payload.append(encode_block(ranks[some], frequency))
            checkpoints.append({"position": position, "ids": len(ids[some]), "crc32": zlib.crc32(ids[some].tobytes())})
            position += len(payload[-1])
        return {"part": part, "segment": number, "lanes": LANES, "first": first, "keys": keys, "lengths": [len(t) // ID.itemsize for t in texts],
                "symbols": zlib.compress(symbols.tobytes()), "frequencies": zlib.compress(frequency.tobytes()),
                "checkpoints": checkpoints, "payload": b"".join(payload)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = tokenizer(vocabulary), TaskContext.get().partitionId()
        keys, texts, size, first, number = [], [], 0, 0, 0
        for batch in batches:
            for k, ids in zip(batch["key"].tolist(), encoder.encode(batch["text"].tolist())):
                keys.append(k)
                texts.append(ids + end)
                size += len(texts[-1]) // ID.itemsize
                if size >= SEGMENT_IDS:
                    yield pd.DataFrame([segment(part, number, first, keys, texts)])
                    keys, texts, size, first, number = [], [], 0, first + size, number + 1
        if keys:
            yield pd.DataFrame([segment(part, number, first, keys, texts)])

    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("_key").sortWithinPartitions("_key", F.xxhash64("text"))
    ordered.select(F.col("_key").cast("string").alias("key"), "text").mapInPandas(encode, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``key``, ``start`` (ids before it), ``n_tokens`` and the ``ids``' bytes.

    A block that does not match its checksum raises an error.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                symbols = np.frombuffer(zlib.decompress(row.symbols), dtype=ID)
                frequency = np.frombuffer(zlib.decompress(row.frequencies), dtype=ID)
                blocks = []
                marks = [*row.checkpoints, {"position": len(row.payload)}]
                for mark, after in zip(marks, marks[1:]):
                    data = row.payload[mark["position"]:after["position"]]
                    blocks.append(decode_block(data, mark["ids"], symbols, frequency, row.lanes).tobytes())
                    if zlib.crc32(blocks[-1]) != mark["crc32"]:
                        raise ValueError(f"damaged block in part {row.part}, segment {row.segment}")
                ids, ends = b"".join(blocks), np.cumsum(row.lengths)
                starts = ends - row.lengths
                for at in range(0, len(ends), 1000):
                    some = slice(at, at + 1000)
                    yield pd.DataFrame({
                        "key": row.keys[some], "part": row.part, "start": row.first + starts[some], "n_tokens": row.lengths[some],
                        "ids": [ids[a * ID.itemsize:b * ID.itemsize] for a, b in zip(starts[some], ends[some])]})

    files = spark.read.parquet(path)
    if "lanes" not in files.columns:
        files = files.withColumn("lanes", F.lit(FIRST_LANES))
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("_size"))
    # one row per file written, so one task can add them up
    before = sizes.select(F.col("part").alias("_part"), F.coalesce(F.sum("_size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    documents = files.mapInPandas(decode, "key string, part int, start long, n_tokens long, ids binary")
    return documents.join(F.broadcast(before), F.col("part") == F.col("_part")).select(
        "key", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")


def round_trip(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all texts below the checkpoint folder, and report what reading them back gives."""
    path = f"{shared_dir(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, path, vocabulary, key, text)
    return read_token_files(docs.sparkSession, path).select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
