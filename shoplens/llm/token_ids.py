"""Token ids of whole texts, by the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID = np.dtype("<u4")
MEMO_WORDS = 500_000
TEXTS = 2500  # split at once

# white space whose split into tokens depends on what follows it
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNSPLITTABLE = rf"{_SPACE} (?:{_SPACE}|\z)|\x00"
_BARE = "\x00"  # stands before words without a space in front, at the start of a text or line
_MARKS = ".,;:!?"
_PLAIN = re.compile(f"({_BARE}?)(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([{_MARKS}]?)")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteTokenizer:
    """Encodes texts with a byte-level vocabulary, remembering the ids of words.

    Such a vocabulary never joins a space to what stands before it, so a text's ids are those of its
    words, each with the space in front. Many texts are split at once, and each distinct word of theirs
    is looked up once. New words of plain letters go straight to the vocabulary's model. Other new ones are
    encoded together in one call; their ids are told apart by the tokens that begin with a space. The
    memory of words is emptied when it holds ``MEMO_WORDS``, which bounds it and changes no result.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.model, splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        # whether letters with a space in front, and a mark after them, reach the model as they are
        self.direct = isinstance(splitter, ByteLevel) and splitter.use_regex and self.tokenizer.normalizer is None and not any(
            re.fullmatch("[ A-Za-z.,;:!?]*", token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        # the vocabulary's character for each byte from 128: those that do not print are counted on from 256
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.symbols = {b: 256 + i for i, b in enumerate(hidden) if b >= 128}
        self.single = {c: self._encode(c).tobytes() for c in ("", "\n", *_MARKS)}
        self.memo: dict[str, bytes] = {}  # by word, without its space

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID)

    def _modelled(self, letters: str, space: str = "Ġ") -> bytes:
        symbols = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.symbols)
        return array("I", [token.id for token in self.model.tokenize(space + symbols)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        others = []
        for word in words:
            if self.direct and word.isascii() and word.isalpha():  # as most are
                self.memo[word] = self._modelled(word)
                continue
            plain = _PLAIN.fullmatch(word) if self.direct else None
            if plain and (plain[1] or not plain[2]):
                bare, line, letters, mark = plain.groups()
                if (ids := self.memo.get(bare + letters)) is None:
                    ids = self.memo[bare + letters] = self._modelled(letters, "" if bare else "Ġ")
                self.memo[word] = self.single[line] + ids + self.single[mark]
            elif word.startswith(_BARE):
                self.memo[word] = self._encode(word[1:]).tobytes()
            else:
                others.append(word)
        for i in range(0, len(others), 2000):
            some = others[i:i + 2000]
            ids = self._encode(" " + " ".join(some))
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) == len(some) and starts[0] == 0:
                raw, ends = ids.tobytes(), np.append(starts[1:], len(ids)) * ID.itemsize
                self.memo.update(zip(some, (raw[a:b] for a, b in zip((starts * ID.itemsize).tolist(), ends.tolist()))))
            else:
                self.memo.update((w, self._encode(f" {w}").tobytes()) for w in some)

    def _encode_split(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that may be split at spaces."""
        lines = pc.replace_substring_regex(pa.array([_BARE + t for t in texts], pa.large_string()), r"([^\s\x00])\n([A-Za-z])", f"\\1 {_BARE}\n\\2")
        split = pc.split_pattern(lines, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        self._learn([w for w in distinct if w not in self.memo])
        found = [self.memo[w] for w in distinct]
        sizes = np.array([len(ids) for ids in found]) // ID.itemsize
        which = words.indices.to_numpy()
        ends = np.cumsum(sizes[which])
        # an id's place among those of the distinct words is as far from its word's start there as it is in the texts
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - sizes[which])
        ids = np.frombuffer(b"".join(found), dtype=ID)[np.repeat(shift, sizes[which]) + np.arange(ends[-1])].tobytes()
        bounds = (np.append(0, ends)[split.offsets.to_numpy()] * ID.itemsize).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for a null text."""
        found: list[bytes] = []
        for at in range(0, len(texts), TEXTS):
            some = [t or "" for t in texts[at:at + TEXTS]]
            whole = pc.match_substring_regex(pa.array(some, pa.large_string()), _UNSPLITTABLE).to_pylist()
            split = self._encode_split(["" if w else t for t, w in zip(some, whole)])
            found += [self._encode(t).tobytes() if w else ids for t, w, ids in zip(some, whole, split)]
        return found


_loaded: dict[str, ByteTokenizer] = {}


def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of ``path``, read once per Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteTokenizer(path)
    return _loaded[path]
