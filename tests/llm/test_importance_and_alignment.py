"""Exact copies, importance resampling and token alignment against plain computations.

All texts here are made up for the tests, some of them damaged on purpose.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starline.llm import exact_copies, frequent, resampling, token_alignment

SCHEMA = "doc_id long, text string, digest string, score string, windows int"
VOCABULARIES = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [
    None, "", " \n\t", "one", "a  b\x1cc d\x00e", "é" * 3000 + " 日本 🎉", "Same text", "SAME TEXT", "İ i̇ ß", "same text",
    "it's <|endoftext|> here </s> ▁ x", "  two  spaces  ", " x y", "a" * 5000, "ｆｕｌｌ ﬁ ①",
]


def rows_of_words(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    known = ["".join(rng.choices("abcdefgh'-é", k=rng.randrange(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(known, k=rng.randrange(60))) for _ in range(count)]
    return [(i, t, "x", None, 1) for i, t in enumerate(ODD_TEXTS + texts)]


@pytest.fixture(scope="module")
def rows():
    return rows_of_words(400, 5) + [(3, "one", None, None, None), (None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_frequent_values_are_found(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("v"))
    assert [r["v"] for r in frequent.frequent_values(rows, "v").collect()] == [7]
    assert frequent.frequent_values(rows.limit(0), "v").count() == 0


def plain_copies(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lower(text or "")].append(doc_id)
    found = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found.update((i, keep, len(ids), i == keep, digest) for i in ids)
    return found


@pytest.mark.parametrize("copies", [0, 3000])
def test_exact_copies_match_a_plain_grouping(spark, rows, copies):
    # A third of the rows or more may share one text.
    rows = rows + [(10_000 + i, "Not Found" if i % 2 else "NOT FOUND", None, None, None) for i in range(copies)]
    documents = spark.createDataFrame(rows, SCHEMA)
    wanted = plain_copies(rows)
    assert Counter(tuple(r) for r in exact_copies.exact_copies(documents).collect()) == wanted
    left = exact_copies.drop_exact_copies(documents)
    assert left.columns == documents.columns
    kept = Counter((i, digest) for i, _, _, stays, digest in wanted.elements() if stays)
    assert Counter((r["doc_id"], hashlib.sha256(lower(r["text"] or "").encode()).hexdigest()) for r in left.collect()) == kept


def plain_ranks(rows: list[tuple], target: list[str | None], percent: int) -> Counter:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        return [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([r[1] for r in rows], target))
    gain = {
        b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s
    }
    scored = []
    for doc_id, text, *_ in rows:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= 39), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    drawn = able[: percent * len(able) // 100]
    ranked = Counter((*r, n) for n, r in enumerate(drawn, 1))
    return ranked + Counter((*r, None) for r in (Counter(scored) - Counter(drawn)).elements())


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_importance_ranks_match_a_plain_sort(spark, rows, documents, percent):
    target = [t for _, t, *_ in rows_of_words(30, 6)]
    target_rows = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.importance_ranks(documents, target_rows, percent)
    assert Counter(tuple(r) for r in found.collect()) == plain_ranks(rows, target, percent)


def test_ranks_are_exact_with_many_ties_and_few_samples(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SAMPLES", 50)
    rng = random.Random(8)
    scored = [(i, rng.choice([-5, 0, 0, 0, 3, rng.randrange(-900, 900)])) for i in range(5000)]
    found = resampling.ranked(spark.createDataFrame(scored, "doc_id long, score long").repartition(7), 3000, 5000).collect()
    order = {i: n for n, (i, _) in enumerate(sorted(scored, key=lambda r: (-r[1], r[0])), 1)}
    assert len(found) == 5000
    assert all(r["rank"] == (order[r["doc_id"]] if order[r["doc_id"]] <= 3000 else None) for r in found)


def test_drawn_documents_keep_their_columns(spark, documents):
    target = spark.createDataFrame([("cab bad",)], "text string")
    drawn = resampling.drawn_documents(documents, target, percent=50, least_words=5)
    assert drawn.columns == documents.columns
    assert 0 < drawn.count() < documents.count()
    assert resampling.importance_ranks(documents.limit(0), target.limit(0)).count() == 0


def plain_alignments(rows: list[tuple]) -> tuple[Counter, dict[int | None, str]]:
    a_model = Tokenizer.from_file(os.path.join(VOCABULARIES, token_alignment.BYTE_VOCABULARY))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(VOCABULARIES, token_alignment.PIECE_MODEL))
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*visible}))}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    aligned = []
    for doc_id, text, *_ in rows:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_parts, b_parts = [bytes(table[c] for c in a_model.id_to_token(i)) for i in a], [b_bytes(i) for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            aligned.append((doc_id, [], [], []))
            continue
        ends = [[sum(map(len, parts[: i + 1])) for i in range(len(parts))] for parts in (a_parts, b_parts)]
        groups, before = [], 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            groups.append([[i for i, e in zip(ids, at) if before < e <= end] for ids, at in zip((a, b), ends)])
            before = end
        aligned.append((doc_id, a, b, groups))
    links = [[(i, j) for x, y in groups for i in x for j in y] for *_, groups in aligned]
    count = Counter(pair for found in links for pair in {*found})
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    result, texts = Counter(), {}
    for (doc_id, a, b, groups), found in zip(aligned, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        texts[doc_id] = text
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        best = sum(count[p] == most[p[0]] for p in found)
        result[doc_id, len(a), len(b), len(groups), len(found), best, sum(count[p] for p in found), digest] += 1
    return result, texts


@pytest.mark.parametrize("block", [50, 1 << 19])
def test_token_alignments_match_a_plain_search(spark, rows, documents, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_WINDOWS", block)
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", 200)
    vocabularies = token_alignment.load_vocabularies(spark)
    wanted, texts = plain_alignments(rows)
    assert sum(n > 0 for _, n, *_ in wanted) > 350
    found = token_alignment.alignment_counts(documents, vocabularies)
    assert Counter(tuple(r) for r in found.collect()) == wanted
    aligned = token_alignment.align_documents(documents, vocabularies)
    assert {r["doc_id"]: r["token_groups"] for r in aligned.collect()} == texts
    assert token_alignment.alignment_counts(documents.limit(0), vocabularies).count() == 0


def test_linked_ids_translate_between_vocabularies(spark):
    documents = spark.createDataFrame([(1, "the house the"), (2, "the tree")], "doc_id long, text string")
    found = token_alignment.linked_ids(documents, token_alignment.load_vocabularies(spark)).collect()
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(VOCABULARIES, token_alignment.PIECE_MODEL))
    assert [r["documents"] for r in found if r["b_id"] == pieces.piece_to_id("▁the")] == [2]
    assert all(r["is_best"] for r in found)
