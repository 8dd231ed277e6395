"""Which tokens of one vocabulary stand for which tokens of another, counted over a corpus.

Every text is encoded whole by a byte-level BPE vocabulary (A) and a SentencePiece model
(B). Where tokens of both end at the same byte and the next ones start with a space, the
text is cut into windows of a few token ids, mostly one word each. A window is split at
its other common ends into groups, the smallest runs of tokens that cover the same bytes;
every A token of a group is linked with every B token of it. Words recur, so each window
is aligned once and remembered by its ids.

How many documents link a pair of ids takes a second look at every document. Documents
are therefore stored in blocks: a block lists its windows and pairs once, so that few
rows are exchanged to bring the corpus-wide counts back to it.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starline.llm.batches import small_parts
from starline.llm.bpe import WORDS, byte_characters
from starline.llm.scratch import stored

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A block ends with the part of a batch in which it has so many distinct windows per document.
BLOCK_WINDOWS = 1 << 17
#: Windows that one Python worker remembers before it starts afresh with the next block.
REMEMBERED_WINDOWS = 1 << 17
_SPACE = "▁"

#: Distinct windows of whole documents whose links are counted at once.
_AT_ONCE = 1 << 17

#: What a block's compressed columns hold: a record per document, the number of each distinct
#: window of each document (as the difference to the one before) and how often it occurs there,
#: each window's number of links, and the place of every link's pair in the block's list.
PACKED = {
    "documents": np.dtype([
        ("doc_id", "<i8"), ("no_id", "?"), ("n_a", "<i4"), ("n_b", "<i4"), ("n_groups", "<i4"), ("n_links", "<i8"),
        ("groups_sha256", "S64"), ("windows", "<i4"),
    ]),
    "windows": np.dtype("<i4"),
    "times": np.dtype("<i4"),
    "sizes": np.dtype("<i4"),
    "links": np.dtype("<i4"),
}
BLOCK_COLUMNS = f"block long, {', '.join(f'{name} binary' for name in PACKED)}, pairs array<long>, holders array<long>"
DOCUMENT_COLUMNS = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)
_SCHEMA = pa.schema({
    "block": pa.int64(), **dict.fromkeys(PACKED, pa.binary()), "pairs": pa.list_(pa.int64()), "holders": pa.list_(pa.int64()),
})
_WINDOW = np.dtype([("number", "<i4"), ("times", "<i4")])

def byte_encoding(vocabulary: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Encoder for a byte-level BPE vocabulary given as its JSON text, and each id's bytes.

    Strings of special tokens inside texts are plain text to it.
    """
    model = json.loads(vocabulary)["model"]
    to_byte = {c: b for b, c in byte_characters().items()}
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids aren't in the order of its merges")
    ranks = {}
    for token, number in model["vocab"].items():
        if all(c in to_byte for c in token) and (len(token) == 1 or number >= merged[0]):
            ranks[bytes(map(to_byte.__getitem__, token))] = number
    special = {t["content"] for t in json.loads(vocabulary)["added_tokens"]}
    ranks = {k: n for k, n in ranks.items() if k.decode("utf-8", "replace") not in special}
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        token_bytes[number] = token
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), token_bytes


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a SentencePiece model stands for."""
    return [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace(_SPACE, " ").encode()
        for i, piece in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    ]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Windows(dict[bytes, int]):
    """Alignments of windows, numbered in the order in which they were first met.

    A key is the window's A ids, a mark and its B ids, packed. New windows get a number at
    once and are aligned together by `align_new`.
    """

    MARK = b"\xff" * 4

    def __init__(self, a_bytes: list[bytes], b_bytes: list[bytes]):
        super().__init__()
        self._bytes = a_bytes, b_bytes
        self._sizes = [np.array([*map(len, t)]) for t in self._bytes]
        # Each id as text with what may follow it: the next id, the B ids, or the next group.
        most = max(map(len, self._bytes))
        self._names = [f"{i}{mark}" for i in range(most) for mark in ",|;"]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self._new: list[bytes] = []
        #: Each window's bytes (None where A and B differ) and groups as text.
        self.texts: list[bytes | None] = []
        self.groups: list[str] = []
        self.n_groups = array("q")
        #: Links of all windows in a row, and where each window's begin.
        self.pairs, self.starts = array("q"), array("q", [0])

    def __missing__(self, key: bytes) -> int:
        self._new.append(key)
        self[key] = number = len(self)
        return number

    def align_new(self) -> None:
        """Split the new windows at the common ends of their tokens into groups, and link these."""
        if not self._new:
            return
        ids = np.frombuffer(b"".join(k + self.MARK for k in self._new), "<i4")
        self._new = []
        is_mark = ids == -1
        ends, behind_mark = np.flatnonzero(is_mark)[1::2], np.cumsum(is_mark) % 2 == 1
        in_a, in_b = ~behind_mark & ~is_mark, behind_mark & ~is_mark
        a, b = ids[in_a], ids[in_b]
        # How many A and B tokens there are up to the end of each window.
        a_until, b_until = np.cumsum(in_a)[ends], np.cumsum(in_b)[ends]
        a_ends, b_ends = (np.cumsum(size[i]) for size, i in zip(self._sizes, (a, b), strict=True))
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_size, b_size = (np.bincount(g, minlength=len(ends)) for g in (a_group, b_group))
        b_first = np.cumsum(b_size) - b_size

        partners = b_size[a_group]
        linked = _runs(b_first[a_group], partners)
        self.pairs.frombytes((np.repeat(a.astype("<i8"), partners) << 32 | b[linked]).tobytes())
        self.starts.frombytes((np.cumsum(partners)[a_until - 1] + self.starts[-1]).astype("<i8").tobytes())
        self.n_groups.frombytes(np.diff(a_group[a_until - 1], prepend=-1).astype("<i8").tobytes())

        # Ids as text: of each group the A ids, then the B ids.
        names = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (a_group, b_group))
        names[np.arange(len(a)) + b_first[a_group]] = a * 3 + last_a
        names[np.arange(len(b)) + np.cumsum(a_size)[b_group]] = b * 3 + 2 * last_b
        named = [*map(self._names.__getitem__, names.tolist())]
        texts = [b"".join(map(t.__getitem__, i.tolist())) for t, i in zip(self._bytes, (a, b), strict=True)]
        first = start = 0
        for until, end in zip((a_until + b_until).tolist(), a_ends[a_until - 1].tolist(), strict=True):
            self.groups.append("".join(named[first:until]))
            text = texts[0][start:end]
            self.texts.append(text if text == texts[1][start:end] else None)
            first, start = until, end


class Aligner:
    """Encodes texts by both vocabularies and aligns the tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        encoding, a_bytes = byte_encoding(vocabulary)
        self._encode_a = encoding.encode_ordinary
        pieces = SentencePieceProcessor(model_proto=model)
        self._encode_b = pieces.encode
        tokens = a_bytes, piece_bytes(pieces)
        self._sizes = [np.array([*map(len, t)]) for t in tokens]
        self._spaced = [np.array([t[:1] == b" " for t in side]) for side in tokens]
        self.windows = Windows(*tokens)

    def align(self, texts: list[str | None]) -> list[tuple[int, int, list[int]]]:
        """Per text the number of A and of B tokens and its windows; (0, 0, []) if they don't make it up."""
        result: list[tuple[int, int, list[int]]] = [(0, 0, [])] * len(texts)
        encoded = []
        for at, text in enumerate(texts):
            if text:
                ids = np.array(self._encode_a(" " + text), "<i4"), np.array(self._encode_b(text), "<i4")
                if self._sizes[0][ids[0]].sum() == self._sizes[1][ids[1]].sum():
                    encoded.append((at, *ids))
        if not encoded:
            return result
        # All texts in a row: each begins at an end that both sides share.
        spaces, starts, packed, firsts = [], [], [], []
        for side in (0, 1):
            parts = [e[side + 1] for e in encoded]
            ids, sizes = np.concatenate(parts), np.array([*map(len, parts)])
            ends = np.cumsum(self._sizes[side][ids])
            spaced = self._spaced[side][ids]
            firsts.append(np.cumsum(sizes) - sizes)
            spaced[firsts[side]] = True
            spaces.append(np.flatnonzero(spaced))
            starts.append((ends - self._sizes[side][ids])[spaces[side]])
            packed.append(ids.tobytes())
        # Common ends before tokens that start with a space.
        _, *found = np.intersect1d(*starts, assume_unique=True, return_indices=True)
        cuts = [s[f] for s, f in zip(spaces, found, strict=True)]
        (i, j), (k, m) = (((c * 4).tolist(), [*(c[1:] * 4).tolist(), len(p)]) for c, p in zip(cuts, packed, strict=True))
        a, b, mark = *packed, self.windows.MARK
        keys = [a[i:j] + mark + b[k:m] for i, j, k, m in zip(i, j, k, m, strict=True)]
        numbers = [*map(self.windows.__getitem__, keys)]
        self.windows.align_new()

        borders = [*np.searchsorted(cuts[0], firsts[0]).tolist(), len(numbers)]
        for (at, a_ids, b_ids), first, until in zip(encoded, borders, borders[1:], strict=False):
            own = numbers[first:until]
            parts = [*map(self.windows.texts.__getitem__, own)]
            if None not in parts and b"".join(parts) == b" " + texts[at].encode("utf-8", "replace"):
                result[at] = len(a_ids), len(b_ids), own
        return result

    def groups(self, found: list[int]) -> str:
        """The aligned groups of a text's windows, as `a1,a2|b1;a3|b2,b3`."""
        return "".join(map(self.windows.groups.__getitem__, found))[:-1]


_loaded: dict[int, Aligner] = {}


def _aligner(files: Broadcast) -> Aligner:
    """One aligner for each pair of vocabularies in a Python worker, kept between batches and tasks."""
    key = hash(files.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(*files.value)
    return _loaded[key]


def load_vocabularies(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """Both vocabulary files (by default those in $TOKENIZER_DIR), a few MB, sent to executors once."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_MODEL), "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def align_documents(documents: DataFrame, vocabularies: Broadcast) -> DataFrame:
    """The documents with their aligned groups as `token_groups`, in place of any column so named.

    `a1,a2|b1;a3|b2,b3` says that ids a1 and a2 cover the bytes of b1. Empty for NULL and
    empty texts and for those that the tokens don't give back byte for byte.
    """

    @F.arrow_udf("string")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(vocabularies)
        for texts in small_parts(batches):
            found = aligner.align(texts.to_pylist())
            yield pa.array([aligner.groups(windows) for _, _, windows in found], pa.string())
            if len(aligner.windows) > REMEMBERED_WINDOWS:
                aligner.windows.forget()

    return documents.withColumn("token_groups", aligned("text"))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values, given the runs' lengths."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class _Block:
    """Aligned documents of one task, with the windows and pairs that they share."""

    def __init__(self, aligner: Aligner):
        self._aligner = aligner
        self._documents: list[tuple] = []
        self._windows: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_ids: list[int | None], texts: list[str | None]) -> None:
        known = self._aligner.windows
        for doc_id, (n_a, n_b, found) in zip(doc_ids, self._aligner.align(texts), strict=True):
            digest = hashlib.sha256(self._aligner.groups(found).encode()).hexdigest() if found else ""
            number, times = np.unique(np.array(found, "<i4"), return_counts=True)
            starts = np.frombuffer(known.starts, "<i8")
            n_links = int(((starts[number + 1] - starts[number]) * times).sum())
            n_groups = int((np.frombuffer(known.n_groups, "<i8")[number] * times).sum()) if found else 0
            del starts  # An array can't grow while it is viewed.
            self._documents.append((doc_id or 0, doc_id is None, n_a, n_b, n_groups, n_links, digest, len(number)))
            self._windows.append(np.rec.fromarrays([number, times], dtype=_WINDOW))
            self.size += len(number) + 1

    def row(self, block: int) -> dict:
        """The block as a row of BLOCK_COLUMNS; `holders` counts the documents that link each pair."""
        documents, windows = np.array(self._documents, PACKED["documents"]), np.concatenate(self._windows)
        known = self._aligner.windows
        starts, pairs = np.frombuffer(known.starts, "<i8"), np.frombuffer(known.pairs or array("q", [0]), "<i8")
        used, windows["number"] = np.unique(windows["number"], return_inverse=True)
        sizes = starts[used + 1] - starts[used]
        places = _runs(starts[used], sizes)
        distinct, pair = np.unique(pairs[places], return_inverse=True)
        firsts = np.cumsum(sizes) - sizes
        holders, at = np.zeros(len(distinct), np.int64), 0
        # Some documents at a time, as all their links at once would take much memory.
        ends = np.cumsum(documents["windows"])
        cuts = np.unique(np.searchsorted(ends, np.arange(_AT_ONCE, self.size + _AT_ONCE, _AT_ONCE)).clip(max=len(ends) - 1)) + 1
        for until in cuts.tolist():
            sub = windows["number"][ends[at] - documents["windows"][at] : ends[until - 1]]
            owner = np.repeat(np.arange(until - at), documents["windows"][at:until])
            linked = np.repeat(owner, sizes[sub]) << 32 | pair[_runs(firsts[sub], sizes[sub])]
            holders += np.bincount(np.unique(linked) & 0xFFFFFFFF, minlength=len(distinct))
            at = until
        # A document's windows are in ascending order, so their differences are small.
        numbers = np.diff(windows["number"], prepend=0)
        found = {"documents": documents, "windows": numbers, "times": windows["times"], "sizes": sizes, "links": pair}
        pack = zstandard.ZstdCompressor().compress
        packed = {name: pack(values.astype(PACKED[name]).tobytes()) for name, values in found.items()}
        return {"block": block, "pairs": distinct, "holders": holders} | packed


def _blocks(documents: DataFrame, vocabularies: Broadcast) -> DataFrame:
    """The documents' alignments in blocks, each with the pairs it links."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabularies)
        number, block = TaskContext.get().partitionId() << 32, _Block(aligner)
        for batch in batches:
            for part in small_parts([batch]):
                block.add(part["doc_id"].to_pylist(), part["text"].to_pylist())
                if block.size >= BLOCK_WINDOWS:
                    yield pa.RecordBatch.from_pylist([block.row(number)], _SCHEMA)
                    number, block = number + 1, _Block(aligner)
                    if len(aligner.windows) > REMEMBERED_WINDOWS:
                        aligner.windows.forget()
        if block.size:
            yield pa.RecordBatch.from_pylist([block.row(number)], _SCHEMA)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCK_COLUMNS)


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """(block, place, pair, holders): each block's pairs with their place in its list."""
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "found"))
    return listed.select("block", "place", F.col("found.pairs").alias("pair"), F.col("found.holders").alias("holders"))


def _pair_counts(pairs: DataFrame) -> DataFrame:
    """(pair, documents, is_best): in how many documents each pair is linked, and if that is most for its A id."""
    counts = pairs.groupBy("pair").agg(F.sum("holders").alias("documents"))
    a_id = F.shiftright("pair", 32)
    # No more rows than the vocabulary has ids.
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(most), a_id == F.col("a_id")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("is_best")
    )


def linked_ids(documents: DataFrame, vocabularies: Broadcast) -> DataFrame:
    """(a_id, b_id, documents, is_best): all pairs of ids that stand for common bytes somewhere.

    `documents` is the number of documents that link the two, and `is_best` marks the pairs
    with the highest number for their A id: a translation from one vocabulary to the other.
    """
    counts = _pair_counts(_block_pairs(stored(_blocks(documents, vocabularies), "blocks")))
    return counts.select(
        F.shiftright("pair", 32).cast("int").alias("a_id"),
        F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b_id"),
        "documents",
        "is_best",
    )


def alignment_counts(documents: DataFrame, vocabularies: Broadcast) -> DataFrame:
    """Per document row, how it is aligned and how common its links are in the corpus.

    Columns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair is the
    most common one for its A id, ties included), count_sum (documents that link the pair,
    summed over all links) and groups_sha256, the digest of `align_documents`' groups.

    NULL and empty texts, and texts that either vocabulary doesn't give back byte for byte,
    have zeros and an empty digest. Repeated rows count as documents of their own; rows
    without doc_id stay; an empty table gives an empty result. doc_id is an integer, and
    only it and text are read.
    """
    blocks = stored(_blocks(documents, vocabularies), "blocks")
    pairs = _block_pairs(blocks)
    counts = stored(_pair_counts(pairs), "pair-counts")
    # At most as many entries as one block's list of pairs.
    counted = F.sort_array(F.collect_list(F.struct("place", "documents", "is_best"))).alias("counted")
    found = pairs.join(counts, "pair").groupBy("block").agg(counted)
    found = found.select("block", F.col("counted.documents").alias("counts"), F.col("counted.is_best").alias("best"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = {name: batch[name][row] for name in batch.schema.names}
                yield _document_rows(part)

    joined = blocks.select("block", *PACKED).join(found, "block", "left")
    return joined.drop("block").mapInArrow(totals, DOCUMENT_COLUMNS)


def _document_rows(block: dict[str, pa.Scalar]) -> pa.RecordBatch:
    """The rows of one block's documents."""
    unpack = zstandard.ZstdDecompressor().decompress
    documents, windows, times, sizes, links = (np.frombuffer(unpack(block[k].as_py()), kind) for k, kind in PACKED.items())
    columns = {name: documents[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    for name, per_pair in (("n_best", "best"), ("count_sum", "counts")):
        values = block[per_pair].values
        values = values.cast(pa.int64()).to_numpy() if values is not None else np.zeros(0, np.int64)
        per_window = _sums(values[links], sizes)
        columns[name] = _sums(per_window[np.cumsum(windows)] * times, documents["windows"])
    arrays = {name: pa.array(values.astype(np.int64), pa.int64()) for name, values in columns.items()}
    arrays["doc_id"] = pa.array(columns["doc_id"], pa.int64(), mask=documents["no_id"])
    arrays["groups_sha256"] = pa.array(documents["groups_sha256"].astype(str))
    return pa.RecordBatch.from_pydict(arrays)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in each of the folder's documents."""
    return alignment_counts(spark.read.parquet(f"{folder}/documents.parquet"), load_vocabularies(spark))
