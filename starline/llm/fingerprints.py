"""Document fingerprints from closed syncmers: how much of a text two documents share.

A stretch of K bytes is an anchor if, of the shorter stretches inside it, the smallest
by hash lies at one of its two ends. That depends on nothing outside the stretch, so
equal passages have equal anchors wherever they stand and whatever surrounds them.
A fingerprint lists anchors in the order of the text, so that two texts count as alike
only as far as they say the same things in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starline.llm.batches import small_parts

#: Bytes in an anchor, and in the stretches compared inside it.
ANCHOR_BYTES, INNER_BYTES = 16, 6
#: Anchors a fingerprint keeps, the smallest by hash of the whole text's.
FINGERPRINT_ANCHORS = 256
_ANCHORS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("position", "hash")]))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Numbers scattered over 64 bits, equal ones alike."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _stretches(data: np.ndarray, width: int) -> np.ndarray:
    """A number for each stretch of `width` bytes; equal stretches have equal numbers."""
    values, have = data.astype(np.uint64) + np.uint64(1), 1
    while have < width:
        step = min(have, width - have)
        values = _mixed(values[:-step] * np.uint64(0xD6E8FEB86659FD93) + values[step:])
        have += step
    return values


def syncmers(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's anchors end, in UTF-8 bytes from 0, and their hashes.

    The text is read as if zeros stood before it, so that short texts have anchors too.
    """
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = _stretches(np.frombuffer(bytes(ANCHOR_BYTES - 1) + raw, np.uint8), INNER_BYTES)
    inside = ANCHOR_BYTES - INNER_BYTES + 1
    smallest, have = inner, 1
    while have < inside:
        step = min(have, inside - have)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        have += step
    first, last = inner[: len(smallest)], inner[inside - 1 :]
    at = np.flatnonzero((first == smallest) | (last == smallest))
    middle = inner[at + INNER_BYTES]
    return at, _mixed(_mixed(first[at] * np.uint64(3) + middle) + last[at])


def fingerprint(text: str | None) -> str:
    """The text's smallest anchor hashes, as they follow each other in it, 8 hex digits each; empty for an empty text.

    The second, third, ... time an anchor occurs counts as an anchor of its own, so a
    passage repeated over and over weighs as much as other text of its length.
    """
    _, hashes = syncmers(text)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
    counts = np.diff(np.append(starts, len(hashes))).astype(np.int64)
    nth = np.arange(len(hashes)) - np.repeat(starts.astype(np.int64), counts)
    marks, at = np.unique((_mixed(hashes + nth.astype(np.uint64)) >> np.uint64(32)).astype(">u4"), return_index=True)
    in_text = np.argsort(order[at[:FINGERPRINT_ANCHORS]])
    return marks[:FINGERPRINT_ANCHORS][in_text].tobytes().hex()


def _longest_rise(places: np.ndarray) -> int:
    """How many of these different numbers can be kept so that they ascend."""
    if (places[1:] > places[:-1]).all():
        return len(places)
    lowest_ends: list[int] = []
    for place in places.tolist():
        length = bisect_left(lowest_ends, place)
        lowest_ends[length : length + 1] = [place]
    return len(lowest_ends)


def likeness(a: str, b: str) -> float:
    """Estimated share of two texts' anchors that both have in the same order, 0 to 1; two empty texts: 1."""
    one, two = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (a, b))
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    # Up to here both fingerprints are complete: a fingerprint that isn't full has all anchors.
    ends = [x.max() for x in (one, two) if len(x) == FINGERPRINT_ANCHORS]
    if ends:
        one, two = one[one <= min(ends)], two[two <= min(ends)]
    _, at_one, at_two = np.intersect1d(one, two, assume_unique=True, return_indices=True)
    return 2 * _longest_rise(at_two[np.argsort(at_one)]) / (len(one) + len(two))


@F.arrow_udf(T.StringType())
def _fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in small_parts(batches):
        yield pa.array([fingerprint(t.as_py()) for t in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def _likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([None if x is None or y is None else likeness(x, y) for x, y in pairs], pa.float64())


@F.arrow_udf(_ANCHORS)
def _anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("position", pa.int64()), ("hash", pa.int64())]))
    for texts in small_parts(batches):
        found = [(at.tolist(), hashes.view(np.int64).tolist()) for at, hashes in (syncmers(t.as_py()) for t in texts)]
        yield pa.array([[{"position": p, "hash": h} for p, h in zip(*x, strict=True)] for x in found], kind)


def text_fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column's whole text. Equal texts have equal fingerprints; NULL counts as empty."""
    return _fingerprints(text)


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprint columns, 0 to 1: the part that is the same in the same order. NULL if either is."""
    return _likenesses(a, b)


_COMPARED = T.StructType([
    T.StructField("fingerprint", T.StringType()),
    T.StructField("others", T.ArrayType(T.StructType([
        T.StructField("fingerprint", T.StringType()), T.StructField("likeness", T.DoubleType()),
    ]))),
])


@F.arrow_udf(_COMPARED)
def _compared(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    kind = pa.struct([
        ("fingerprint", pa.string()),
        ("others", pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())]))),
    ])
    # The columns go through as one, so that each part has the same rows of all of them.
    for rows in small_parts(pa.StructArray.from_arrays(b, [str(i) for i in range(len(b))]) for b in batches):
        compared = []
        for texts in zip(*rows.flatten(), strict=True):
            own, *others = (fingerprint(t.as_py()) for t in texts)
            compared.append({"fingerprint": own, "others": [{"fingerprint": o, "likeness": likeness(own, o)} for o in others]})
        yield pa.array(compared, kind)


def compared_texts(text: Column | str, *others: Column | str) -> Column:
    """Struct of a text's `fingerprint` and its `others`: each other text's `fingerprint` and `likeness` to the first.

    The same as `text_fingerprint` and `fingerprint_likeness` give, in one step for all columns.
    """
    return _compared(text, *others)


def document_anchors(documents: DataFrame) -> DataFrame:
    """(doc_id, position, hash) of every anchor, for joins that align passages of different documents.

    Two documents that share a passage share its anchors' hashes at a constant distance of
    positions, counted in UTF-8 bytes to an anchor's end. Empty and NULL texts have no anchors.
    """
    return documents.select("doc_id", F.inline(_anchors("text")))
