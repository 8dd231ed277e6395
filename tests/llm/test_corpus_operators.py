"""The corpus operators against plain computations, round trips and held-out ratings.

All texts here are made up for the tests, some of them damaged or offensive on purpose.
"""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starline.llm import bpe, fingerprints, fixity, licences, mixing, near_duplicates, quality_classifier
from starline.llm import quality_rules, sentence_spans, token_files
from starline.llm.components import connected_components
from starline.llm.scratch import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARIES = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " \n\t", "one", "a  b\x1cc d", "é" * 5000 + " 日本 🎉", "same text here now", "same text here now"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd documents: NULLs everywhere, empty and long texts, copies, and a repeated row."""
    rows = [(i, t, "en", "web", None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(7, "same text here now", "en", "web", None), (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).withColumns({"component_id": F.lit("x"), "topic": F.lit(1), "digest": F.lit(2)})


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 120), rng.randrange(50, 120)) for _ in range(45)]
    links += [(200, i) for i in range(201, 260)]
    root = {n: n for link in links for n in link if link[0] != link[1]}
    for _ in range(len(root)):
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == root
    assert len(found) == len(root)


def test_near_duplicates_match_all_pairs(spark, odd):
    rng = random.Random(2)
    base = words(rng, 400).split()
    texts = [words(rng, 30) for _ in range(20)]
    for _ in range(25):
        changed = list(base)
        changed[rng.randrange(400)] = "changed"
        texts.append(" ".join(changed))
    prints = {i: near_duplicates.simhash(t) for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in texts:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(rows).collect()} == group
    found = near_duplicates.near_duplicates(odd).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    assert {r["component_id"] for r in found if r["doc_id"] in (0, 1, 2)} == {0}
    left = near_duplicates.drop_near_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(r["doc_id"] or -1 for r in left.collect()) == [-1, -1, 3, 4, 5, 6]


@pytest.mark.parametrize("name", [bpe.VOCABULARY, token_files.VOCABULARY])
def test_token_ids_equal_the_library(name):
    path = os.path.join(VOCABULARIES, name)
    with open(path, encoding="utf-8") as file:
        own = (bpe.ByteBpe if name == bpe.VOCABULARY else token_files.WordTokens)(file.read())
    library, rng = Tokenizer.from_file(path), random.Random(3)
    parts = [*"  \n\tabSTrRe'.,;!*|<>#1Σé日🎉\x1c\x85 ", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "hello"]
    for text in [*filter(None, ODD_TEXTS), *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        if name == bpe.VOCABULARY:
            assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_remembered_words_take_little_memory():
    with open(os.path.join(VOCABULARIES, bpe.VOCABULARY), encoding="utf-8") as file:
        own = bpe.ByteBpe(file.read())
    tracemalloc.start()
    for number in range(150_000):
        own.encode(str(number))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 20_000_000


def test_word_ids_stay_right_when_the_memory_starts_afresh(monkeypatch):
    path = os.path.join(VOCABULARIES, token_files.VOCABULARY)
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 3)
    with open(path, encoding="utf-8") as file:
        own = token_files.WordTokens(file.read())
    library = Tokenizer.from_file(path)
    for text in ["One two, THREE four.", "one İ <|endoftext|> <|ENDOFTEXT|>", "", "two's I\u0307 é, e\u0301!"] * 2:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(own) < 20


def test_token_files_round_trip_and_read_one_document(spark, odd):
    folder = shared_folder(spark, "test")
    token_files.write_token_files(odd, lambda t: (t or "").encode("utf-32-le"), folder)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    stored = [(r["doc_id"], bytes(r["token_ids"]).decode("utf-32-le")) for r in rows]
    assert Counter(stored) == Counter((r["doc_id"], r["text"] or "") for r in odd.collect())
    assert [i for i, _ in stored] == sorted((i for i, _ in stored), key=lambda i: -1 if i is None else i)
    uri = spark.read.parquet(f"{folder}/files").first()["uri"]
    file = token_files.TokenFile(uri)
    assert [file.tokens(i).tobytes() for i in range(len(file.ids))] == [ids for _, ids in file]


def test_fingerprints_tell_how_much_is_shared():
    rng = random.Random(4)
    a, b = words(rng, 800), words(rng, 800)
    edited = a[: len(a) * 3 // 4] + b[: len(a) // 4]
    marks = {t: fingerprints.fingerprint(t) for t in (a, b, edited)}
    assert fingerprints.likeness(marks[a], marks[a]) == 1
    assert 0.6 < fingerprints.likeness(marks[a], marks[edited]) < 0.9
    assert fingerprints.likeness(marks[a], marks[b]) < 0.05
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") == ""
    assert fingerprints.likeness("", "") == 1
    assert fingerprints.likeness("", marks[a]) == 0
    # Anchors depend on their own text alone: moved, the passage has them at a constant distance.
    (at, hashes), (moved, others) = fingerprints.syncmers(a), fingerprints.syncmers(b + a)
    late = {(p - len(b), h) for p, h in zip(moved, others, strict=True)}
    assert all((p, h) in late for p, h in zip(at, hashes, strict=True) if p >= fingerprints.ANCHOR_BYTES)


def test_passages_in_another_order_are_less_alike():
    rng = random.Random(5)
    passages = [words(rng, 300) for _ in range(4)]
    text, halves_swapped, reversed_order = (" ".join(passages[i] for i in order) for order in ((0, 1, 2, 3), (2, 3, 0, 1), (3, 2, 1, 0)))
    marks = fingerprints.fingerprint(text)
    assert 0.35 < fingerprints.likeness(marks, fingerprints.fingerprint(halves_swapped)) < 0.65
    assert 0.15 < fingerprints.likeness(marks, fingerprints.fingerprint(reversed_order)) < 0.4
    # A passage put in front moves all others but leaves their order.
    assert fingerprints.likeness(marks, fingerprints.fingerprint(words(rng, 300) + " " + text)) > 0.8


def test_texts_are_compared_in_one_step_as_one_by_one(spark, odd):
    pairs = odd.select("text", F.reverse("text").alias("other"))
    single = [fingerprints.text_fingerprint(c) for c in ("text", "other")]
    found = pairs.select(fingerprints.compared_texts("text", "other", "text").alias("c")).select(
        "c.fingerprint", F.col("c.others")[0]["fingerprint"], F.col("c.others")[0]["likeness"], F.col("c.others")[1]["likeness"]
    )
    wanted = pairs.select(*single, fingerprints.fingerprint_likeness(*single), F.lit(1.0))
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, wanted.collect()))


def test_longest_rise_matches_trying_all_choices():
    rng = random.Random(6)
    for n in range(8):
        places = np.array(rng.sample(range(20), n), int)
        rising = (c for k in range(n + 1) for c in combinations(places.tolist(), k) if list(c) == sorted(c))
        assert fingerprints._longest_rise(places) == max(map(len, rising))


def test_repeated_passages_stay_only_where_they_come_first(spark, odd):
    rng = random.Random(5)
    passage = " ".join(words(rng, 9).capitalize() + "." for _ in range(6)) + " "
    own = [" ".join(words(rng, 8).capitalize() + "." for _ in range(5)) + " " for _ in range(6)]
    rows = [(i, own[i] + passage + own[i + 3], "en", "web", 0) for i in range(3)] + [(9, own[0] * 2, "en", "web", 0)]
    cleaned = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert cleaned == {0: rows[0][1], 1: own[1] + own[4], 2: own[2] + own[5], 9: ""}
    same = sentence_spans.remove_repeated_spans(odd)
    assert Counter(r["text"] for r in same.collect()) == Counter(r["text"] for r in odd.collect())


def test_repeats_that_start_amid_a_sentence_are_found(spark):
    rng = random.Random(10)
    passages = [words(rng, 70) for _ in range(20)]
    rows = [(20 * k + i, f"{words(rng, 11 + 3 * k)} {p} {words(rng, 30)}", "en", "web", 0) for k in range(2) for i, p in enumerate(passages)]
    cleaned = sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).where("doc_id >= 20").collect()
    assert sum(r["removed_chars"] > 35 * 6 for r in cleaned) >= 18


def test_repeats_without_spaces_are_found(spark):
    rng = random.Random(11)

    def text(first: int, n: int) -> str:
        return "".join("".join(chr(first + rng.randrange(40)) for _ in range(18)) + "。" for _ in range(n))

    rows = []
    for script, first in enumerate((0x4E00, 0x3042, 0x0E01)):
        passage = text(first, 5)
        rows += [(10 * script + i, text(first, 2) + passage + text(first, 2), "", "web", 0) for i in range(2)]
    cleaned = sentence_spans.remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["removed_chars"] for r in cleaned} == {0: 0, 1: 95, 10: 0, 11: 95, 20: 0, 21: 95}


def test_quality_rules_count_and_judge(spark, odd):
    assert quality_rules.text_counts("a b c a b c\nx #\nx #\n\n") == (10, 10, 2, 1, 6)
    rng = random.Random(6)
    good = [(i, words(rng, 100), "en", "web", 0) for i in range(60)]
    junk = [(100, words(rng, 100).replace(" ", " #$% "), "en", "web", 0), (101, "again " * 90, "en", "web", 0), (102, "short", None, None, 0)]
    rows = quality_rules.judge_documents(spark.createDataFrame(good + junk, SCHEMA)).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {100, 101, 102}
    assert {r["doc_id"] for r in rows if r["base_failed"]} == {101, 102}
    assert not any(r["kept"] for r in quality_rules.judge_documents(odd).collect())


def test_repeated_words_are_judged_by_peers(spark):
    rng = random.Random(12)
    again = words(rng, 10)
    rows = [(i, words(rng, 100), "en", "web", 0) for i in range(60)]
    rows += [(100, f"{words(rng, 30)} {again} {words(rng, 30)} {again} {again} {again}", "en", "web", 0)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).where("not kept").collect()
    assert [(r["doc_id"], r["base_failed"]) for r in judged] == [(100, False)]


def test_classifier_grades_held_out_texts(spark, odd):
    rng = random.Random(7)
    texts, grades = [], []
    for _ in range(600):
        grade = rng.choice([0, 1, 2, 2])
        text = words(rng, 60)
        text = text + " nastyword" if grade == 0 else text.upper() if grade == 1 else text
        texts.append(quality_classifier.text_features(text))
        grades.append(grade)
    model = quality_classifier.fit_grades(texts[:400], np.array(grades[:400]))
    good = np.array([model.at_least(t)[-1] >= 0.5 for t in texts[400:]])
    assert (good == (np.array(grades[400:]) == 2)).mean() > 0.97
    assert list(model.thresholds) == sorted(model.thresholds)
    nothing = quality_classifier.fit_grades([], np.array([], int))
    assert [r["selected"] for r in quality_classifier.grade_documents(odd, nothing).where("doc_id < 3").collect()] == [False] * 3


@pytest.mark.parametrize("one_task_cells", [0, 100])
def test_raking_meets_all_targets(spark, odd, monkeypatch, one_task_cells):
    monkeypatch.setattr(mixing, "ONE_TASK_CELLS", one_task_cells)
    cells = [(s, t, n) for s, t, n in (("a", "x", 10), ("a", "y", 50), ("b", "x", 5), ("b", "y", 900))]
    targets = {
        "source": spark.createDataFrame([("a", 0.4), ("b", 0.6)], "source string, target double"),
        "topic": spark.createDataFrame([("x", 0.3), ("y", 0.7)], "topic string, target double"),
    }
    fitted = mixing.rake(spark.createDataFrame(cells, "source string, topic string, tokens long"), targets).collect()
    for column, value, target in (("source", "a", 0.4), ("source", "b", 0.6), ("topic", "x", 0.3), ("topic", "y", 0.7)):
        assert sum(r["weight"] for r in fitted if r[column] == value) == pytest.approx(target, abs=1e-4)
    drawn = mixing.mixed_sample(odd).collect()
    assert {r["doc_id"] for r in drawn} <= {None, 3, 4, 5, 6, 7}


def test_stray_documents_leave_the_corpus_to_be_drawn(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 50), *(("ja", "c") if i % 3 == 2 else ("en", "ab"[i % 3])), 0) for i in range(600)]
    strays = [(1000, words(rng, 5), "ja", "a", 0)]
    drawn = mixing.mixed_sample(spark.createDataFrame(rows + strays, SCHEMA))
    assert drawn.count() > 200


def test_small_sources_are_weighted_on_their_own(spark):
    rows = [(0, "word " * 200_000, "en", "large", 0), (1, "word " * 100, "en", "small", 0), (2, "word", "en", "tiny", 0)]
    drawn = mixing.mixed_sample(spark.createDataFrame(rows * 30, SCHEMA).withColumn("doc_id", F.monotonically_increasing_id()))
    chances = {r["source"]: r["probability"] for r in drawn.select("source", "probability").distinct().collect()}
    assert chances["tiny"] == pytest.approx(1)
    assert chances["small"] == pytest.approx(100 ** (mixing.TEMPER - 1))


def test_fixity_audit_finds_each_damaged_record(spark, tmp_path):
    rng = random.Random(8)
    records = [rng.randbytes(rng.randrange(0, 9000)) for _ in range(300)]
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in records]))).tolist()
    data = b"".join(records)
    damaged = bytearray(data)
    for at in (7, 150):
        damaged[offsets[at]] ^= 1
    for name, content in (("one", data), ("two", bytes(damaged[: offsets[299]]))):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc").write_bytes(content)
    rows = [("a.warc", o, len(r)) for o, r in zip(offsets, records, strict=False)]
    index = spark.createDataFrame([*rows, rows[3], (None, None, None)], "archive string, offset long, length long")
    found = fixity.damaged_records(index, str(tmp_path / "one"), str(tmp_path / "two")).collect()
    assert {r["offset"] for r in found} == {offsets[7], offsets[150], offsets[299]}
    assert {r["offset"] for r in found if r["other_digest"] == "missing"} == {offsets[299]}


def test_licences_are_known_in_other_dress(spark, odd):
    known = licences.known_licences(spark)
    texts = {r["licence"]: r["text"] for r in known.collect()}
    mit = texts["MIT"].replace("Copyright (c) <year> <copyright holders>", "Copyright 2020 Some Body\nAll rights reserved.")
    rows = [(1, mit.upper().replace("SUBLICENSE", "sub-licence")), (2, mit + " And more."), (3, texts["ISC"].replace("\n", " \n"))]
    found = licences.licences_of_texts(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {1: "MIT", 2: None, 3: "ISC"}
    assert licences.licences_of_texts(odd, known).where("licence is null").count() == odd.count()


def test_whole_licences_are_known_by_any_title(spark):
    known = licences.known_licences(spark)
    texts = {r["licence"]: r["text"] for r in known.collect()}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    mit = texts["MIT"].removeprefix("MIT License")
    apache = texts["Apache-2.0"]
    rows = [
        ("MIT", "The MIT License (MIT)" + mit), ("MIT", mit), ("Apache-2.0", apache.partition("APPENDIX")[0]),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Some Body")), *texts.items(),
    ]
    found = licences.licences_of_texts(spark.createDataFrame(list(enumerate(t for _, t in rows)), "doc_id long, text string"), known)
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_licences_are_known_without_line_breaks(spark):
    known = licences.known_licences(spark)
    rows = []
    for r in known.collect():
        owned = r["text"].replace("<year> <copyright holders>", "2020 Some Body\nand Others").replace("<year> <owner>", "2020 Some Body")
        rows += [(r["licence"], " ".join(owned.split())), (r["licence"], owned)]
    rows += [("MIT", " ".join(t.removeprefix("MIT License").split())) for name, t in rows if name == "MIT"]
    rows += [(None, "Copyright 2020 Some Body"), (None, "All about this tool. " + rows[0][1])]
    found = licences.licences_of_texts(spark.createDataFrame(list(enumerate(t for _, t in rows)), "doc_id long, text string"), known)
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_long_lists_of_owners_are_left_out(spark):
    known = licences.known_licences(spark)
    texts = {r["licence"]: r["text"] for r in known.collect()}
    owner = "Copyright (c) <year> <copyright holders>"
    many = "Copyright (c) 2003-2021 " + ", ".join(f"Some Body the {i}th" for i in range(60))
    article = "Copyright law is old. " + "Most of the works that it protects were made long after it. " * 5
    rows = [
        ("MIT", texts["MIT"].replace(owner, many)), ("MIT", texts["MIT"].replace(owner, f" * {many}\r\n * {many}\n\n{owner}")),
        (None, texts["MIT"].replace(owner, article)), (None, f"{article}\n{texts['MIT']}"), (None, many), (None, "¶"),
        # The terms themselves may have a line that starts with the word.
        ("BSD-3-Clause", texts["BSD-3-Clause"].replace("copyright notice", "\ncopyright notice")),
    ]
    found = licences.licences_of_texts(spark.createDataFrame(list(enumerate(t for _, t in rows)), "doc_id long, text string"), known)
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_licences_that_a_caller_adds_are_known_with_other_owners(spark):
    # Made-up licences for this test.
    terms = "The accompanying material may be shared by anybody who\nkeeps this notice and names the makers."
    short = "Whoever finds this work is free to change it and give it away."
    known = spark.createDataFrame(
        [("Shared", f"Shared Work License\n\nCopyright (c) 2001 First Maker\n\n{terms}"), ("Finders", short), ("None", None)],
        "licence string, text string",
    ).union(licences.known_licences(spark))
    texts = [
        f"Shared Work Licence\nCopyright 2020, 2021 Someone Else and others. All rights reserved.\n{terms.upper()}",
        f"Copyright (c) 2024 Another Finder {short}",
        f"Copyright (c) 2024 Another Finder {'An article about something else. ' * 10} {short}",
        f"Copyright (c) 2001 First Maker\n\n{terms} And more.",
        None,
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["licence"] for r in licences.licences_of_texts(documents, known).collect()}
    assert found == {0: "Shared", 1: "Finders", 2: None, 3: None, 4: None}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    steps = (
        near_duplicates.near_duplicates, near_duplicates.drop_near_duplicates, sentence_spans.remove_repeated_spans,
        quality_rules.judge_documents, quality_rules.keep_good_documents, mixing.mixed_sample, fingerprints.document_anchors,
    )
    for step in steps:
        assert step(empty).count() == 0, step


def test_passages_are_removed_as_by_a_plain_search(spark):
    """Against a search in one process that knows every earlier document's spans."""
    rng = random.Random(14)
    passages = [words(rng, 30) + "." for _ in range(12)]
    texts = [". ".join([words(rng, 9), *rng.choices(passages, k=rng.randrange(4)), words(rng, 12)]) for _ in range(80)]
    rows = [(i, t, "en", "web", 0) for i, t in enumerate([*texts, None, "", texts[0]])]
    # One notice on very many pages, one row twice, one without doc_id.
    rows += [(1000 + i, f"{words(rng, 5)}.\n{passages[0]}\n{passages[1]}", "en", "web", 0) for i in range(3000)]
    rows += [rows[5], (None, texts[1], "en", "web", 0)]
    seen, wanted = set(), Counter()
    for doc_id, text, *_ in sorted(set(rows), key=lambda r: (r[0] is None, r[0])):
        pieces = sentence_spans.sentences(text)
        gone, own = set(), set()
        for start, end, span in sentence_spans.spans(pieces):
            if span in seen or span in own:
                gone.update(range(start, end))
            own.add(span)
        seen |= own
        left = "".join(p for i, (p, _) in enumerate(pieces) if i not in gone)
        wanted[doc_id, None if text is None else left] += rows.count((doc_id, text, "en", "web", 0))
    documents = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("covered", "kept_text", "place", "span")})
    cleaned = sentence_spans.remove_repeated_spans(documents)
    assert cleaned.columns == [*documents.columns, "removed_chars"]
    assert Counter((r["doc_id"], r["text"]) for r in cleaned.collect()) == wanted
