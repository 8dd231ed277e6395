"""Token-id files that give out single documents without being read whole.

A file is a row of independent zstandard frames, one per document, each holding the
document's token ids as little-endian unsigned 32-bit integers. Two skippable frames
follow: the documents' ids, and a seek table in the published zstandard seekable format
(compressed size, size and checksum of every frame, then a fixed footer). So any
zstandard tool can unpack a file whole, and a reader that wants one document fetches the
end of the file and that document's frame.

A corpus is a folder of such files, in ascending order of doc_id from file to file, with
a small Parquet table `files` that lists them.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from starline.llm.scratch import shared_folder

VOCABULARY, END_ID = "word_bpe_49k.json", 2
#: Numbers of the zstandard formats: a skippable frame, the seek table's frame, its last
#: four bytes, and the flag that says that its entries have checksums.
SKIPPABLE, SEEK_TABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
#: Stands for a missing doc_id in a file.
NO_ID = -(1 << 63)
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_READ_AHEAD = 8 << 20
#: Words whose ids one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 20


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to one file; `close` adds the ids and the seek table."""

    def __init__(self, uri: str):
        files, path = fs.FileSystem.from_uri(uri)
        self._out = files.open_output_stream(path, compression=None)
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._ids: list[int] = []
        self._entries: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        frame = self._compress(token_ids)
        self._out.write(frame)
        self._ids.append(NO_ID if doc_id is None else doc_id)
        self._entries.append((len(frame), len(token_ids), _checksum(token_ids)))
        self.tokens += len(token_ids) // 4

    def close(self) -> int:
        """Finish the file; the number of its documents."""
        ids = np.array(self._ids, "<i8").tobytes()
        self._out.write(struct.pack("<II", SKIPPABLE, len(ids)) + ids)
        entries = np.array([*self._entries, (len(ids) + 8, 0, _checksum(b""))], _ENTRY)
        footer = struct.pack("<IBI", len(entries), WITH_CHECKSUMS, SEEKABLE)
        table = entries.tobytes() + footer
        self._out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self._out.close()
        return len(self._ids)


class TokenFile:
    """Reads documents of one file by position; `ids` has their doc_ids in order."""

    def __init__(self, uri: str):
        files, path = fs.FileSystem.from_uri(uri)
        self._file = files.open_input_file(path)
        length = self._file.size()
        frames, flags, magic = struct.unpack("<IBI", self._at(length - 9, 9))
        if magic != SEEKABLE or flags != WITH_CHECKSUMS:
            raise ValueError(f"{uri} has no seek table with checksums")
        entries = np.frombuffer(self._at(length - 9 - frames * _ENTRY.itemsize, frames * _ENTRY.itemsize), _ENTRY)
        self._entries = entries[:-1]
        self._starts = np.concatenate(([0], np.cumsum(entries["packed"], dtype=np.int64)))
        self.ids = np.frombuffer(self._at(self._starts[-2] + 8, int(entries[-1]["packed"]) - 8), "<i8")
        self._decompress = zstandard.ZstdDecompressor().decompress

    def _at(self, start: int, size: int) -> bytes:
        return self._file.read_at(int(size), int(start))

    def _unpack(self, position: int, frame: bytes) -> bytes:
        data = self._decompress(frame, max_output_size=int(self._entries[position]["size"]))
        if _checksum(data) != self._entries[position]["checksum"]:
            raise ValueError(f"document {self.ids[position]} doesn't match its checksum")
        return data

    def tokens(self, position: int) -> np.ndarray:
        """Token ids of one document; only its frame is read and unpacked."""
        start, end = self._starts[position], self._starts[position + 1]
        return np.frombuffer(self._unpack(position, self._at(start, end - start)), "<u4")

    def __iter__(self) -> Iterator[tuple[int | None, bytes]]:
        """(doc_id, packed token ids) of every document, read some MB at a time."""
        first = 0
        while first < len(self.ids):
            start = self._starts[first]
            last = max(first + 1, int(np.searchsorted(self._starts, start + _READ_AHEAD, "right")) - 1)
            last = min(last, len(self.ids))
            block = self._at(start, self._starts[last] - start)
            for at in range(first, last):
                frame = block[self._starts[at] - start : self._starts[at + 1] - start]
                doc_id = int(self.ids[at])
                yield None if doc_id == NO_ID else doc_id, self._unpack(at, frame)
            first = last


def write_token_files(documents: DataFrame, encode: Callable[[str | None], bytes], folder: str) -> None:
    """Store the documents' token ids as files in `folder`, in ascending order of doc_id.

    `encode` gives a text's packed ids; it runs where the files are written, one document
    at a time, so ids are never held or moved in bulk. Rows without a doc_id come first; rows that share one stay in any order; an empty table gives no files. A
    task that is run again writes new files, and `files` lists only those of the tasks
    that counted. The folder must be in a store that Arrow can write: a file system that
    all executors share, S3, GCS or HDFS.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        writer, uri = None, f"{folder}/{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                writer = writer or TokenFileWriter(uri)
                writer.add(doc_id.as_py(), encode(text.as_py()))
        if writer:
            row = {"part": part, "uri": uri, "documents": writer.close(), "tokens": writer.tokens}
            yield pa.RecordBatch.from_pylist([row])

    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listed = rows.mapInArrow(write, "part long, uri string, documents long, tokens long")
    listed.write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, token_ids) of every stored document; start counts the ids of all documents before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, size, rows = row["start"], 0, []
                for doc_id, ids in TokenFile(row["uri"]):
                    rows.append({"doc_id": doc_id, "start": start, "token_ids": ids})
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size >= _READ_AHEAD:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        size, rows = 0, []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()})
    # One row per file: a running sum over them is small whatever the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").select(
        "uri", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")
    )
    spread = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "uri")
    return spread.mapInArrow(read, "doc_id long, start long, token_ids binary")


class WordTokens(dict):
    """Packed token ids of words by the tokenizers library, which sees each word once for many texts.

    For vocabularies that drop white space, ignore case, leave plain letters as they are and
    keep letters and punctuation apart: there, the ids of a text are those of its words in a row.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._encode(word)
        return ids

    def _encode(self, word: bytes) -> bytes:
        # A word in other letters or before a mark is known from its plain form. Added tokens
        # like <|this|> are told by their letters' case, so they are left as they are.
        if b"<|" not in word:
            if word != (small := word.lower()):
                return self[small]
            if word.isalpha():
                return np.array([t.id for t in self._model.tokenize(word.decode())], "<u4").tobytes()
            bare = word.rstrip(b".,;:!?#$%&*")
            if bare != word and bare[-1:].isalpha():
                return self[bare] + self[word[len(bare) :]]
        return np.array(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        raw = text.encode("utf-8", "replace")
        return b"".join(map(self.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))


_loaded: dict[int, WordTokens] = {}


def _tokens(vocabulary: Broadcast) -> WordTokens:
    """One encoder for each vocabulary in a Python worker, kept between batches and tasks."""
    key = hash(vocabulary.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordTokens(vocabulary.value)
    return _loaded[key]


def word_encoder(vocabulary: Broadcast, end_id: int = END_ID) -> Callable[[str | None], bytes]:
    """Encoder of whole texts with `end_id` after each; NULL counts as empty."""
    end = struct.pack("<I", end_id)
    return lambda text: _tokens(vocabulary).encode(text or "") + end


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the folder's documents into token files, read those back, and digest each document's ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    target = shared_folder(spark, "token-files")
    write_token_files(documents, word_encoder(vocabulary), target)
    return read_token_files(spark, target).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
