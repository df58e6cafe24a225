"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer.

The encoder finds exact merges without replaying them.  An Aho-Corasick
automaton gives the longest token that starts at each position of a word.
A sequence of tokens is the one that merging would produce exactly if every
neighbouring pair is compatible, that is, if merging their joined text keeps
the boundary between them.  So the encoder takes the longest token, tries
shorter ones while the pair with the token before is incompatible, and steps
back where none fits; a position found dead is never tried again, which
keeps the work linear in the word's length.  Compatible pairs are kept in a
table, and so are the token ids of words, which repeat in any text.

Decoding looks tokens up in one buffer that holds all token texts, by a
table of offsets.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.llm.batches import pieces, row_ranges
from itinera.sources.raw import read_table

WORD_END = " "  # stands for the end-of-word mark; no byte symbol is a blank
NO_TOKEN = -1
WORDS_KEPT = 400_000  # words whose ids a worker keeps, about 100 MB
TOKENS_AT_ONCE = 1_000_000  # tokens decoded at a time


def byte_symbols() -> dict[int, str]:
    """Printable symbol of each byte: itself where it is printable in Latin-1, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


class WordBpe:
    """Encoder and decoder for a vocabulary with merges and an end-of-word suffix (a ``tokenizers`` JSON file)."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        own = lambda s: s[: -len(suffix)] + WORD_END if s.endswith(suffix) else s
        self.symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        ids = {own(s): i for s, i in model["vocab"].items()}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.length = [0] * size
        for s, i in ids.items():
            self.length[i] = len(s)
        self.left, self.right, self.rank = [NO_TOKEN] * size, [NO_TOKEN] * size, [-1] * size
        self.merged: dict[tuple[int, int], int] = {}
        for order, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b = own(a), own(b)
            token = ids[a + b]
            self.left[token], self.right[token], self.rank[token] = ids[a], ids[b], order
            self.merged[ids[a], ids[b]] = token
        # Tokens that merging never leaves whole take no part in matching.
        whole = {s: i for s, i in ids.items() if self.rank[i] < 0 and len(s.rstrip(WORD_END)) == 1
                 or self.rank[i] >= 0 and self._keeps_boundary(self.left[i], self.right[i], self.rank[i])}
        self.shorter = [NO_TOKEN] * size
        self.matcher = ahocorasick.Automaton()
        for s, i in whole.items():
            self.matcher.add_word(s, i)
            self.shorter[i] = next((whole[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in whole), NO_TOKEN)
        self.matcher.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        texts = [b""] * size
        for s, i in [*model["vocab"].items(), *self.special.items()]:
            texts[i] = s.encode() + b" "
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.buffer = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def _keeps_boundary(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether merging the joined text of tokens ``a`` and ``b`` keeps the boundary between them.

        Goes back in time: whatever merge was made last on either side is
        undone, and the two symbols that then touch must not have had an
        earlier merge of their own.  Of equal merges the left one comes first.
        ``before``: only merges of a lower rank count.
        """
        while True:
            across = self.merged.get((a, b))
            if across is not None and self.rank[across] < before:
                return False
            if self.rank[a] < 0 and self.rank[b] < 0:
                return True
            if self.rank[a] > self.rank[b]:
                before, a = self.rank[a], self.right[a]
            else:
                before, b = self.rank[b] + 1, self.left[b]

    def _fits(self, a: int, b: int) -> bool:
        fits = self.compatible.get((a, b))
        if fits is None:
            fits = self.compatible[a, b] = self._keeps_boundary(a, b)
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, as merging would give them."""
        text = "".join(self.symbols[b] for b in word.encode()) + WORD_END
        longest = [NO_TOKEN] * (len(text) + 1)
        length, shorter = self.length, self.shorter
        for end, token in self.matcher.iter(text):
            longest[end + 1 - length[token]] = token  # later ends are longer
        dead = bytearray(len(text) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            while token != NO_TOKEN and (dead[at + length[token]] or out and not self._fits(out[-1], token)):
                token = shorter[token]
            if token == NO_TOKEN:
                dead[at] = 1
                token = out.pop()
                at -= length[token]
            else:
                out.append(token)
                at += length[token]
                token = longest[at]
        return out

    def _word_bytes(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            if len(self.known) >= WORDS_KEPT:
                self.known.clear()
                self.compatible.clear()
            ids = self.known[word] = np.array(self.encode_word(word), dtype=np.int32).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as 32-bit integers; none for null.  Strings of special tokens give their ids."""
        if not text:
            return b""
        parts = self.splitter.split(text) if self.splitter and any(s in text for s in self.special) else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(map(self._word_bytes, self.words.findall(plain)))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """UTF-8 bytes of the tokens' texts, each followed by a blank."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        where = np.repeat(starts - (ends - sizes), sizes)
        where += np.arange(len(where))
        return self.buffer[where]


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordBpe:
    return WordBpe(definition)


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``doc_id`` and the token ``ids`` of each text; a null or empty text has none.

    ``definition`` is the content of the tokenizer's JSON file, sent along
    with the tasks, so workers need no file of their own.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            texts = batch.column(1)
            for a, b in pieces(texts):
                coded = [tokenizer.encode(t) for t in texts[a:b].to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], ids], names=["doc_id", "ids"])

    rows = docs.select("doc_id", F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])
    return rows.mapInArrow(encode, schema)


def decode_ids(coded: DataFrame, definition: str) -> DataFrame:
    """``coded`` (``doc_id``, ``ids``) with the ``decoded`` text: token texts joined by one blank."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            column = batch.column(1)
            ends = column.offsets.to_numpy()
            for a, b in row_ranges(np.diff(ends), TOKENS_AT_ONCE):
                texts = []
                for i in range(a, b):
                    ids = column.values[int(ends[i]):int(ends[i + 1])].to_numpy()
                    texts.append(tokenizer.decode(ids)[:-1].tobytes())
                decoded = pa.array(texts, type=pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], column[a:b], decoded],
                                                 names=["doc_id", "ids", "decoded"])

    return coded.select("doc_id", "ids").mapInArrow(
        decode, T.StructType([*coded.select("doc_id", "ids").schema, T.StructField("decoded", T.StringType())]))


def read_definition(spark: SparkSession, path: str | None = None) -> str:
    """Content of a tokenizer file; ``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` by default."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of every document."""
    rows = decode_ids(encode_texts(docs, definition), definition)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document of the collection and decode its tokens again."""
    return token_digests(read_table(spark, folder, "documents"), read_definition(spark))
