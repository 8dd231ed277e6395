"""Removal of passages that a corpus repeats, by sliding spans of consecutive sentences.

Every span of a few sentences is hashed, and equal spans meet in one shuffle of the whole
corpus' hashes. The first place of a span, by doc_id and position, keeps it; at every
other place its sentences are removed. Spans that a large share of the documents has (a
notice on every page) are found beforehand and settled without the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from starline.llm.batches import small_parts
from starline.llm.frequent import frequent_values
from starline.llm.scratch import discard, stored, unused_name

#: A span has at least so many sentences, and goes on until it has so many words.
SPAN_SENTENCES, SPAN_WORDS = 2, 25
#: Sentences also end after one word in so many, chosen by the word's own hash: a passage
#: that starts amid a sentence is then cut alike wherever it stands.
WORDS_PER_CUT = 8
#: Sentences still longer are cut after so many words.
SENTENCE_WORDS = 20
#: Marks that end a sentence.
_MARKS = ".!?。！？"
_REMEMBERED_WORDS, _LONGEST_REMEMBERED = 100_000, 40
#: Characters of scripts that put no space between words (Thai to Burmese, Khmer, Chinese,
#: Japanese), their marks above and below, and signs that join the next letter to the last.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u2e80-\u2fff\u3001-\u30ff\u31f0-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
_ATTACHED = "".join(c for c in map(chr, range(0x0E00, 0x3100)) if re.match(f"[{_UNSPACED}]", c) and category(c)[0] == "M")
_JOINING = "\u1039\u17d2"
#: A word, or a character of those scripts, with the white space behind it.
_WORD = re.compile(rf"\s*(?:[{_UNSPACED}](?:[{_JOINING}]\S|[{_ATTACHED}])*|[^\s{_UNSPACED}]+)\s*|\s+")
_CHARACTER = re.compile(f"[{_UNSPACED}]")
#: Such a character counts as so much of a word.
CHARACTER_WORDS = 0.5


class _Words(dict[str, tuple[float, bool]]):
    """(length, whether a sentence ends after it) of each word with its white space."""

    def __missing__(self, found: str) -> tuple[float, bool]:
        word = found.strip()
        space = found[len(found.rstrip()) :]
        size = CHARACTER_WORDS if _CHARACTER.match(word) else 1
        chosen = xxh3_64_intdigest(word.encode("utf-8", "replace")) % int(WORDS_PER_CUT / size) == 0
        ends = chosen or word[-1:] in _MARKS or bool(space.strip(" \t"))
        if len(found) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[found] = size, ends
        return size, ends


_words = _Words()


def sentences(text: str | None) -> list[tuple[str, float]]:
    """The text in pieces that make it up again, each with its number of words.

    Pieces are sentences, or parts of them, with the white space after them.
    """
    found = _WORD.findall(text or "")
    pieces, start, length = [], 0, 0
    for i, (size, ends) in enumerate(map(_words.__getitem__, found), 1):
        length += size
        if ends or length >= SENTENCE_WORDS:
            pieces.append(("".join(found[start:i]), length))
            start, length = i, 0
    if start < len(found):
        pieces.append(("".join(found[start:]), length))
    return pieces


def spans(pieces: list[tuple[str, float]]) -> Iterator[tuple[int, int, int]]:
    """(first sentence, sentence after the last, hash) of each span, without regard to white space.

    A span starts at every sentence and takes in as many as it needs to be long enough.
    Where none of these ends, one reaches back as far as it needs, so that a repeated
    passage is covered to its last sentence.
    """
    plain = [" ".join(piece.split()) for piece, _ in pieces]
    first, total = 0, 0
    for end, (_, length) in enumerate(pieces, 1):
        total += length
        starts = []
        while end - first >= SPAN_SENTENCES and total >= SPAN_WORDS:
            starts.append(first)
            total -= pieces[first][1]
            first += 1
        for start in starts or ([first - 1] if first else []):
            yield start, end, xxh3_128_intdigest(" ".join(plain[start:end]).encode("utf-8", "replace"))


def _signed(value: int, bits: int) -> int:
    value &= (1 << bits) - 1
    return value - (1 << bits) if value >> (bits - 1) else value


def text_spans(text: str | None) -> tuple[list[int], list[int], list[int], list[int]]:
    """A text's different spans, in three lists, and the places of those that it repeats itself.

    A span has a hash of 64 bits and one of 32, and the place where it first stands: the
    characters before its start and up to its end, packed into one number.
    """
    pieces = sentences(text)
    ends = [0, *accumulate(len(piece) for piece, _ in pieces)]
    first: dict[int, int] = {}
    again = []
    for start, end, span in spans(pieces):
        place = ends[start] << 32 | ends[end]
        if first.setdefault(span, place) != place:
            # One place for spans that overlap or follow one another.
            joined = again and again[-1] & 0xFFFFFFFF >= ends[start]
            again.append(min(again.pop(), place) >> 32 << 32 | ends[end] if joined else place)
    return [_signed(s, 64) for s in first], [_signed(s >> 64, 32) for s in first], [*first.values()], again


def document_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans, checks, places, again) per document row, as `text_spans` gives them."""

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            found = zip(*map(text_spans, part["text"].to_pylist()), strict=True)
            lists = [pa.array(f, pa.list_(kind)) for f, kind in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], *lists], names)
        # The worker lives on and runs other steps.
        _words.clear()

    kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64()
    names = ["doc_id", "text_hash", "spans", "checks", "places", "again"]
    rows = documents.select("doc_id", F.hash("text").alias("text_hash"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    lists = "spans array<long>, checks array<int>, places array<long>, again array<long>"
    return rows.mapInArrow(of_texts, f"doc_id {id_type}, text_hash int, {lists}")


def repeated_places(found: DataFrame) -> DataFrame:
    """(doc_id, text_hash, place) of all spans that stand in an earlier document, given `document_spans`."""
    each = found.select("doc_id", "text_hash", F.explode(F.arrays_zip("spans", "checks", "places")).alias("s")).select(
        "doc_id", "text_hash", F.col("s.spans").alias("span"), F.col("s.checks").alias("check"), F.col("s.places").alias("place")
    )
    document = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    frequent = F.broadcast(frequent_values(each, "span"))
    # As many rows as there are frequent values, however many documents have them.
    firsts = each.join(frequent, "span", "left_semi").groupBy("span", "check").agg(F.min(document).alias("first"))
    here = each.join(F.broadcast(stored(firsts, "frequent-spans")), ["span", "check"]).where(document != F.col("first"))
    in_order = Window.partitionBy("span", "check").orderBy(F.col("doc_id").asc_nulls_last(), "text_hash")
    others = each.join(frequent, "span", "left_anti").withColumn("nth", F.rank().over(in_order)).where("nth > 1")
    columns = "doc_id", "text_hash", "place"
    return here.select(*columns).unionByName(others.select(*columns))


def without_places(text: str, places: list[int]) -> str:
    """The text without the characters at these places, which may overlap."""
    kept, at = [], 0
    for place in sorted(places):
        start, end = place >> 32, place & 0xFFFFFFFF
        if start > at:
            kept.append(text[at:start])
        at = max(at, end)
    return "".join([*kept, text[at:]])


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages removed from `text`, plus the long `removed_chars`.

    A sentence goes if a span that holds it occurs earlier: in a document with a smaller
    doc_id, or further up in the same text. All rows and other columns stay, but for one
    named removed_chars, which is replaced; a text made up of repeats becomes empty; NULL
    texts stay NULL. Rows equal in doc_id and text are one document and change alike; those
    without doc_id come after all others. An empty table gives an empty result.
    """
    found = stored(document_spans(documents), "spans")
    own = found.where(F.size("again") > 0).select("doc_id", "text_hash", F.col("again").alias("places"))
    others = repeated_places(found).select("doc_id", "text_hash", F.array("place").alias("places"))
    places = F.flatten(F.collect_set("places")).alias("places")
    covered = stored(own.unionByName(others).groupBy("doc_id", "text_hash").agg(places), "covered").alias("covered")
    discard(found)

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            for rows in small_parts([pa.StructArray.from_arrays([texts, ranges], ["text", "places"])]):
                pairs = zip(rows.field("text").to_pylist(), rows.field("places").to_pylist(), strict=True)
                yield pa.array([without_places(t, p) if t and p else t for t, p in pairs], pa.string())

    text, kept = F.col("documents.text"), unused_name(documents, "kept_text")
    same = F.col("documents.doc_id").eqNullSafe(F.col("covered.doc_id")) & (F.hash(text) == F.col("covered.text_hash"))
    joined = documents.alias("documents").join(covered, same, "left")
    result = joined.select("documents.*", cleaned(text, F.col("covered.places")).alias(kept))
    removed = F.coalesce(F.char_length("text") - F.char_length(kept), F.lit(0)).cast("long").alias("removed_chars")
    others = [F.col(kept).alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != "removed_chars"]
    return result.select(*others, removed)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents, each passage left only where it occurs first."""
    return remove_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
