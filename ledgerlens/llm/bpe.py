"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

Merging pairs again for every word repeats the work on common beginnings.
Here the distinct words of a batch form a trie that is walked depth first.
Each node stores one number, the last token of the encoding of its prefix:
the only token that ends there and that byte-pair encoding leaves beside the
last token of the prefix before it.  So each shared prefix is encoded once,
and a word's tokens are read off by stepping back from its end.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from ledgerlens.llm.arrow import pieces
from ledgerlens.llm.words import span_hashes

_NEVER = 1 << 40
#: Encoded words that a worker remembers, and checked token pairs.
_WORDS_KEPT, _PAIRS_KEPT = 300_000, 500_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Code points whose kind is looked up at a time; a power of two.
_LOOKED_UP = 1 << 14
#: The pattern that the word splitter below implements.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLITICS = ("s", "t", "re", "ve", "m", "ll", "d")


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def character_kinds() -> np.ndarray:
    """Whether each code point is a space, letter, number or something else.

    They are looked up in short runs, as strings and spans take over 200 bytes for each.
    """
    kind = np.full(0x110000, _OTHER, dtype=np.uint8)
    splitters = [(which, pre_tokenizers.Split(Regex(pattern), "removed", invert=True))
                 for which, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"))]
    for first in range(0, len(kind), _LOOKED_UP):
        # Surrogates are no characters; spaces stand for them.
        run = "".join(" " if 0xD800 <= c < 0xE000 else chr(c) for c in range(first, first + _LOOKED_UP))
        for which, splitter in splitters:
            for _, (start, end) in splitter.pre_tokenize_str(run):
                kind[first + start:first + end] = which
    return kind


class WordBpe:
    """Encoder and decoder for a ``tokenizer.json`` text whose BPE marks word ends.

    Texts are brought to NFC and lower case and split by the file's own
    pattern; white space is dropped.
    """

    def __init__(self, tokenizer_json: str, kinds: bytes | None = None):
        spec = json.loads(tokenizer_json)
        model, letters = spec["model"], _byte_letters()
        suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not suffix or any(
                t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("this needs a BPE vocabulary with word ends and plain added tokens")
        if spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != _PATTERN:
            raise ValueError("this vocabulary splits words by another pattern")
        self.kind = np.frombuffer(kinds, dtype=np.uint8) if kinds else character_kinds()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        vocab = model["vocab"]
        self.strings = {i: s.encode() for s, i in [*vocab.items(), *self.special.items()]}
        # Every ending of a token, with the token if the ending is one and else -1: for
        # tokens within a word, and for those at its end.
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.size: dict[int, int] = {}
        for text, i in vocab.items():
            ends = text.endswith(suffix)
            raw = bytes(letters[c] for c in (text[:-len(suffix)] if ends else text))
            tokens = self.final if ends else self.inner
            for start in range(1, len(raw)):
                tokens.setdefault(raw[start:], -1)
            tokens[raw] = i
            self.size[i] = len(raw)
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            if whole in self.made:
                raise ValueError(f"two merges make {a + b!r}")
            self.rank[pair], self.made[whole] = rank, (*pair, rank)
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.starts = array("I"), array("q", [0])

    def _stay(self, left: int, right: int) -> bool:
        """Whether encoding leaves these two neighbours as they are.

        Goes back in time over the tokens that stood on both sides of their border
        and looks for a merge across it that would have come first.
        """
        rank, made, gone_left, gone_right = self.rank, self.made, _NEVER, _NEVER
        while True:
            across = rank.get((left, right))
            if across is not None and across < gone_left and across <= gone_right:
                return False
            a, b = made.get(left), made.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[2] >= b[2]):
                left, gone_left = a[1], a[2]
            else:
                right, gone_right = b[0], b[2]

    def _last(self, word: bytes, end: int, last: list[int], tokens: dict[bytes, int]) -> int:
        """The last token of the encoding of ``word[:end]``."""
        pairs, start = self.pairs, end - 1
        while start >= 0:
            token = tokens.get(word[start:end])
            if token is None:
                break
            if token >= 0:
                if not start:
                    return token
                pair = last[start] << 32 | token
                stay = pairs.get(pair)
                if stay is None:
                    stay = pairs[pair] = self._stay(last[start], token)
                if stay:
                    return token
            start -= 1
        raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")

    def _learn(self, words: list[tuple[bytes, int]]) -> None:
        """Encode new words, given with their keys, together.

        Sorted words are the trie in depth-first order: what a word shares with the
        one before is the path that the walk does not leave.
        """
        before, last, size = b"", [0], self.size
        for raw, key in sorted(words):
            shared, most = 0, min(len(before), len(raw) - 1, len(last) - 1)
            while shared < most and before[shared] == raw[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(raw)):
                last.append(self._last(raw, end, last, self.inner))
            token, at = self._last(raw, len(raw), last, self.final), len(raw)
            ids = [token]
            while at := at - size[token]:
                token = last[at]
                ids.append(token)
            ids.reverse()
            self.known[key] = len(self.starts) - 1
            self.flat.extend(ids)
            self.starts.append(len(self.flat))
            before = raw

    def _words(self, codes: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words in code points, where no word crosses a start in ``parts``."""
        kind = self.kind[codes]
        begins = kind == _NUMBER
        begins[1:] |= kind[1:] != kind[:-1]
        begins[parts[parts < len(codes)]] = True
        # A quote that opens a word and has one of the clitics behind it takes it along.
        quotes = np.flatnonzero((codes == ord("'")) & begins)
        free, cuts = 0, set(parts.tolist()) if len(quotes) else set()
        for at in quotes.tolist():
            behind = "".join(map(chr, codes[at + 1:at + 3].tolist()))
            clitic = next((c for c in _CLITICS if behind.startswith(c)), None)
            if at < free or not clitic or not cuts.isdisjoint(range(at + 1, at + 1 + len(clitic))):
                continue
            free = at + 1 + len(clitic)
            begins[at + 1:free] = False
            if free < len(codes):
                begins[free] = kind[free] != _SPACE
        edges = np.flatnonzero(begins | (kind == _SPACE))
        starts = edges[kind[edges] != _SPACE]
        ends = np.append(edges, len(codes))[np.searchsorted(edges, starts) + 1]
        return starts, ends

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Token ids of texts without special tokens."""
        plain = [unicodedata.normalize("NFC", p).replace("Σ", "σ").lower() for p in parts]
        joined = "".join(plain)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        bounds = np.cumsum([0, *map(len, plain)])
        starts, ends = self._words(codes, bounds)
        keys = span_hashes(codes, starts, ends)
        slots, distinct = pd.factorize(keys)
        if len(self.known) > _WORDS_KEPT:
            self._forget()
        if len(self.pairs) > _PAIRS_KEPT:
            self.pairs.clear()
        first = np.empty(len(distinct), dtype=np.int64)
        first[slots[::-1]] = np.arange(len(slots))[::-1]
        known, listed = self.known, distinct.tolist()
        self._learn([(joined[starts[i]:ends[i]].encode(), key)
                     for key, i in zip(listed, first.tolist()) if key not in known])
        at = np.array([known[key] for key in listed], dtype=np.int64)[slots]
        offsets, flat = np.array(self.starts), np.array(self.flat, dtype="<u4")
        counts = offsets[at + 1] - offsets[at]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(offsets[at] - total[:-1], counts) + np.arange(total[-1])]
        cuts = total[np.searchsorted(starts, bounds)]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.special_split.split(t) if t and "<|" in t else [t or ""] for t in texts]
        encoded = iter(self._encode_parts([p for parts in split for p in parts[::2]]))
        return [b"".join(next(encoded) if k % 2 == 0 else self.special[p].to_bytes(4, "little")
                         for k, p in enumerate(parts)) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        """The tokens' own strings, separated by spaces, in UTF-8."""
        return b" ".join(map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str, kinds: bytes) -> WordBpe:
    return WordBpe(tokenizer_json, kinds)


def _vocabulary(df: DataFrame, tokenizer_path: str):
    """The tokenizer file (under 2 MB) and the character table (1 MB), made once here and
    sent to every executor."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast((f.read(), character_kinds().tobytes()))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers.

    One row comes back per row of ``docs``.  A NULL text counts as empty and
    has no tokens.  The vocabulary's special tokens are recognised in texts.
    """
    spec = _vocabulary(docs, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(*spec.value)
        for batch in batches:
            for part in pieces(batch, "text", 1 << 20):
                ids = bpe.encode_batch(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "n_tokens", "ids"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {kind}, n_tokens bigint, ids binary").withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` to rows with ``ids`` as ``encode_documents`` returns them.

    The vocabulary has no decoder of its own, so the text is its tokens'
    strings, word ends included, separated by spaces.  NULL ids give ''.
    """
    spec = _vocabulary(encoded, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(*spec.value)
        for batch in batches:
            for part in pieces(batch, "ids", 1 << 20):
                texts = pa.array([bpe.decode(i or b"") for i in part["ids"].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())],
                                                 [*part.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, decoded string")
