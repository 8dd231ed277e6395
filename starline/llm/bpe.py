"""Byte-level BPE: texts to token ids and back, from a published vocabulary file.

A text is cut into words by the vocabulary's pattern, each word into byte symbols, and
the pair of neighbours with the lowest merge rank is joined until no pair has a rank.
Nothing is trained here. The vocabulary file travels with the job, so executors need no
copy of it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm.batches import small_parts

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids one Python worker remembers, some 15 MB of them.
REMEMBERED_WORDS = 1 << 16


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes, in ascending
    order, for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary, given as its JSON text."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        ids, added = data["model"]["vocab"], data["added_tokens"]
        to_char = byte_characters()
        to_byte = {c: b for b, c in to_char.items()}
        self._byte_ids = [ids.get(to_char[b]) for b in range(256)]
        merges = data["model"]["merges"]
        self._ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self._joined = [ids[left + right] for left, right in merges]
        self._bytes = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        self._bytes |= {t["id"]: t["content"].encode() for t in added}
        self._added = {t["content"]: np.array(t["id"], "<u4").tobytes() for t in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        # Without added tokens, a pattern that fits nowhere.
        self._cut = regex.compile("(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")")
        self._words = regex.compile(WORDS)
        self._word_ids = lru_cache(REMEMBERED_WORDS)(self._merge)

    def _merge(self, word: str) -> bytes:
        """Packed ids of one word: a queue of mergeable pairs over a doubly linked list of symbols.

        Entries whose symbols have changed since they were queued are stale and skipped.
        """
        symbols = [i for b in word.encode("utf-8", "replace") if (i := self._byte_ids[b]) is not None]
        end, rank_of = len(symbols), self._ranks.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # For each symbol, the rank of its pair with the next one, and one number to queue it by.
        ranks = [*map(rank_of, zip(symbols, symbols[1:], strict=False)), None]
        queue = [rank << 32 | at for at, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), 1 << 32)
            if ranks[at] != rank:
                continue
            gone = after[at]
            symbols[at] = joined = self._joined[rank]
            symbols[gone] = ranks[gone] = ranks[at] = None
            after[at] = beyond = after[gone]
            if beyond < end:
                before[beyond] = at
                ranks[at] = rank = rank_of((joined, symbols[beyond]))
                if rank is not None:
                    heappush(queue, rank << 32 | at)
            if (back := before[at]) >= 0:
                ranks[back] = rank = rank_of((symbols[back], joined))
                if rank is not None:
                    heappush(queue, rank << 32 | back)
        return np.array([s for s in symbols if s is not None], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text; the strings of added tokens become those tokens."""
        packed = []
        for part in self._cut.split(text):
            if part in self._added:
                packed.append(self._added[part])
            else:
                packed.extend(map(self._word_ids, self._words.findall(part)))
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """The strings of packed token ids in a row; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


_loaded: dict[int, ByteBpe] = {}


def _tokenizer(vocabulary: Broadcast) -> ByteBpe:
    """One tokenizer for each vocabulary in a Python worker, kept between batches and tasks."""
    key = hash(vocabulary.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(vocabulary.value)
    return _loaded[key]


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file (by default the one in $TOKENIZER_DIR), a few MB, sent to executors once."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The documents with `token_ids` in place of any column so named.

    token_ids packs the ids of the whole text as little-endian unsigned 32-bit integers
    (`numpy.frombuffer(token_ids, "<u4")`). A NULL text counts as empty and gives no ids.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _tokenizer(vocabulary).encode
        for texts in small_parts(batches):
            yield pa.array([encode(t.as_py() or "") for t in texts], pa.binary())

    return documents.withColumn("token_ids", encoded("text"))


def decode_documents(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Rows holding packed `token_ids`, with their text as `decoded_text`; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _tokenizer(vocabulary).decode
        for packed in small_parts(batches):
            yield pa.array([decode(p.as_py() or b"") for p in packed], pa.string())

    return encoded.withColumn("decoded_text", decoded("token_ids"))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: token count and digests of the ids and of the text decoded from them."""
    vocabulary = load_vocabulary(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    tokens = decode_documents(encode_documents(documents, vocabulary).drop("text"), vocabulary)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )
