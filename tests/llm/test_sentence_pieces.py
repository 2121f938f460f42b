"""SentencePiece ids against those that the library gives for whole texts."""

import os
import random

import numpy as np
import pytest

from shoplens.llm import sentence_pieces
from shoplens.llm.token_ids import tokenizer_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_ids_and_texts_equal_the_librarys(spark, odd_documents):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    library, rng = SentencePieceProcessor(model_file=path), random.Random(2)
    spaced = ["", " ", "  ", "▁", "a ", " a", "▁▁a  b ", "\n a", "\x00", "<s> </s>"]
    texts = spaced + ["".join(rng.choice(" ▁ab\tc\n é😀\x00Ａ<s>") for _ in range(rng.randrange(1, 40))) for _ in range(500)]
    made_up = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for docs in (odd_documents, made_up):
        encoded = sentence_pieces.with_text(sentence_pieces.with_piece_ids(docs, path), path, name="back").collect()
        assert len(encoded) == docs.count()
        for row in encoded:
            ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
            assert np.frombuffer(row["ids"], dtype="<u4").tolist() == ids and row["back"] == library.decode(ids)
    assert sentence_pieces.with_piece_ids(odd_documents.limit(0), path).count() == 0


def test_common_words_are_bounded(spark):
    docs = spark.createDataFrame([("the cat " * 40 + "x" * 100,), (" ".join(f"w{i}" for i in range(300)),)], "text string")
    assert {r[0] for r in sentence_pieces.common_words(docs, share=20).collect()} == {"the", "cat"}
