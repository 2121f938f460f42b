"""Texts to SentencePiece ids and back, segmenting every common word once for the whole corpus.

SentencePiece marks each space with ``▁``, and no piece of the vocabularies used here goes on past
the start of such a mark. A text's ids are therefore those of its marked words, one after another. The words
of all texts are counted; each common one is segmented once, and the table of them goes to every task.
A task looks up the ids of a text's words by position. Words that are too rare for the table are
segmented where they stand, and remembered until the task has seen many others.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.token_ids import ID

MARK = "▁"
SHARE = 200_000
LONGEST = 32
MEMO_WORDS = 100_000
BATCH = 500

_WORD = re.compile(" +[^ ]*")


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first mark."""
    text = text.replace(MARK, " ")
    if text.startswith(" ") or "  " in text:  # words with several marks
        return [w[1:] for w in _WORD.findall(" " + text)]
    return text.split(" ") if text else []


@cache
def _model(path: str):
    """The model of ``path``, read once per Python worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that span words")
    return model


def _bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class PieceEncoder:
    """Encodes texts with the model file ``path``, starting with a table of known words."""

    def __init__(self, path: str, known: dict[str, bytes]):
        self.model = _model(path)
        self.known = {"": _bytes([self.model.piece_to_id(MARK)]), **known}
        self.ends = _bytes([self.model.bos_id()]), _bytes([self.model.eos_id()])
        self.memo = dict(self.known)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids between a begin and an end id; a null text has only these two."""
        if len(self.memo) > len(self.known) + MEMO_WORDS:
            self.memo = dict(self.known)
        split = [marked_words(t or "") for t in texts]
        if new := list({w for words in split for w in words if w not in self.memo}):
            self.memo.update(zip(new, segmented(self.model, new)))
        begin, end = self.ends
        return [b"".join([begin, *map(self.memo.__getitem__, words), end]) for words in split]


def segmented(model, words: list[str]) -> list[bytes]:
    """The ids of marked words."""
    return list(map(_bytes, model.encode(words, num_threads=1)))


def decoded(model, ids: list[bytes | None]) -> list[str | None]:
    """The texts of ids; null for null."""
    texts = model.decode([np.frombuffer(i or b"", dtype=ID).tolist() for i in ids], num_threads=1)
    return [None if i is None else t for i, t in zip(ids, texts)]


def _with_column(rows: DataFrame, source: str, name: str, kind: T.DataType, start: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Add the column ``name``. Each task calls ``start`` and hands what it returns ``BATCH`` values of ``source`` at a time."""
    others = rows.select(*(c for c in rows.columns if c != name), F.col(source).alias("_source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                *columns, values = batch.slice(at, BATCH).columns
                made = pa.array(work(values.to_pylist()), pa.binary() if kind == T.BinaryType() else pa.string())
                yield pa.RecordBatch.from_arrays([*columns, made], [*batch.schema.names[:-1], name])

    return others.mapInArrow(run, T.StructType([*others.schema.fields[:-1], T.StructField(name, kind)]))


def common_words(docs: DataFrame, text: str = "text", share: int = SHARE) -> DataFrame:
    """The marked words that make up at least one in ``share`` of all characters, which are ``share`` at most.

    Words of over ``LONGEST`` characters are left out, so that the table is bounded in bytes as well.
    """
    total = docs.agg(F.sum(F.length(text))).first()[0] or 0
    words = docs.select(F.explode(F.split(text, " ")).alias("word"))
    counted = words.where((F.length("word") <= LONGEST) & (F.col("word") != "")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") * F.length("word") * share >= F.lit(total)).select("word")


def with_piece_ids(docs: DataFrame, model: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the column ``name``: each text's ids as little-endian unsigned 32-bit integers.

    They equal what the sentencepiece library gives for the whole text, with begin and end ids. A null
    or empty text has only these two. Repeated rows and all other columns stay as they are, and an
    empty table stays empty.
    """
    table = _with_column(common_words(docs, text), "word", "ids", T.BinaryType(), lambda: partial(segmented, _model(model)))
    known = docs.sparkSession.sparkContext.broadcast({r["word"]: bytes(r["ids"]) for r in table.collect()})
    return _with_column(docs, text, name, T.BinaryType(), lambda: PieceEncoder(model, known.value).encode)


def with_text(rows: DataFrame, model: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """Add the column ``name``: the text that ``ids`` stand for, without begin and end ids; null for null."""
    return _with_column(rows, ids, name, T.StringType(), lambda: partial(decoded, _model(model)))
