"""The corpus pipeline as a whole, and mixing to given weights against a plain fit.

All texts and ratings here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starline.llm import bpe, mixing


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_given_weights_are_found_in_the_sample(spark):
    rng = random.Random(1)
    places = [(s, t) for s in "abc" for t in "xy"]
    rows = [(i, words(rng, 20), s, "en", t) for i in range(9000) for s, t in [rng.choice(places + [("a", "x")] * 4)]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, subject string")
    wanted = {("source", "a"): 2, ("source", "b"): 5, ("source", "c"): 3, ("topic", "x"): 0.25, ("topic", "y"): 0.75}
    targets = spark.createDataFrame([(*k, float(v)) for k, v in wanted.items()], "dimension string, value string, target double")
    drawn = mixing.mixed_sample(documents, targets=targets, topics=F.col("subject")).collect()
    shares = {v: sum(r["n_tokens"] for r in drawn if v in (r["source"], r["topic"])) / sum(r["n_tokens"] for r in drawn) for v in "abcxy"}
    assert shares == pytest.approx({"a": 0.2, "b": 0.5, "c": 0.3, "x": 0.25, "y": 0.75}, abs=0.03)
    # The same fit on a plain table.
    table = np.array([[sum(r[2] == s and r[4] == t for r in rows) for t in "xy"] for s in "abc"], float)
    weight = table.copy()
    for _ in range(200):
        weight *= (np.array([0.2, 0.5, 0.3]) / weight.sum(axis=1))[:, None]
        weight *= np.array([0.25, 0.75]) / weight.sum(axis=0)
    chance = weight / table / (weight / table).max()
    found = {(r["source"], r["topic"]): r["probability"] for r in drawn}
    for (s, t), p in found.items():
        assert p == pytest.approx(chance["abc".index(s), "xy".index(t)], rel=1e-4)


def test_targets_that_cannot_be_met_are_reported(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, topic string, tokens long")
    targets = {
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.5), ("absent", 9.0)], "source string, target double"),
        "topic": spark.createDataFrame([("x", 0.9), ("y", 0.1)], "topic string, target double"),
    }
    unmet = mixing.unmet_targets(mixing.rake(cells, targets), ["source", "topic"]).collect()
    assert {(r["dimension"], r["value"]) for r in unmet} == {("source", "a"), ("source", "b")}
    wrong = spark.createDataFrame([("colour", "red", 1.0)], "dimension string, value string, target double")
    with pytest.raises(ValueError, match="colour"):
        mixing.mixed_sample(spark.createDataFrame([(1, "a", "b", "c")], "doc_id long, text string, source string, lang string"), targets=wrong)


def test_pipeline_filters_and_encodes_a_small_corpus(spark, tmp_path):
    rng = random.Random(2)
    passage = ". ".join(words(rng, 9) for _ in range(8)) + "."
    good = {i: words(rng, 150) for i in range(0, 400)}
    copies = {1000 + i: good[i] for i in range(40)}
    sharing = {2000 + i: f"{words(rng, 60)}. {passage} {words(rng, 60)}" for i in range(30)}
    bad = {3000 + i: f"{words(rng, 60)} nastyword {words(rng, 60)} nastyword" for i in range(200)}
    texts = good | copies | sharing | bad | {4000: None, 4001: "", 4002: " "}
    # Columns named like those that the operators make.
    clashing = {name: F.lit(7) for name in ("selected", "removed_chars", "topic", "probability", "chances", "covered", "draw", "token_count")}
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en" if i % 3 else None, "ab"[i % 2], None if t is None else len(t)) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, schema).withColumns(clashing)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    ratings = [(i, int(i < 3000), int(i in bad)) for i in texts if i % 2]
    spark.createDataFrame(ratings, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert len(kept["quality classifier"] & set(bad)) < 10 and len(kept["quality classifier"] & set(good)) > 380
    assert not kept["near-duplicate removal"] & {i for i in copies if i - 1000 in kept["quality classifier"]}

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*documents.columns, "token_ids", "n_tokens"]
    found = result.collect()
    assert len(found) > 200 and {r["doc_id"] for r in found} <= kept["repeated-passage removal"]
    assert all(r["selected"] == r["topic"] == r["removed_chars"] == 7 and r["n_chars"] == len(r["text"]) for r in found)
    assert sum(passage[:200] in r["text"] for r in found) <= 1
    decoded = bpe.decode_documents(result, bpe.load_vocabulary(spark)).select("text", "decoded_text").collect()
    assert all(r["text"] == r["decoded_text"] for r in decoded)

    for table in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
