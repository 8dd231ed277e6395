"""Quality classifier: ordinal regression on graded ratings of whole texts.

One set of weights over hashed words gives each text a score, and ordered thresholds cut
the score into grades. So all grades share what is learned about words, and the model
gives the expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from starline.llm.batches import small_parts
from starline.llm.scratch import unused_name

#: Grades: harmful, poor, good. A document is kept if it is at least as likely good as not.
HARMFUL, POOR, GOOD = range(3)
KEEP_PROBABILITY = 0.5
#: The most rated documents that a fit reads, drawn evenly over all of them.
MOST_RATED = 8000
#: Weights in the model, and the rated documents a word must be in to get one.
FEATURES, LEAST_DOCUMENTS = 1 << 18, 3
_STEPS, _RATE, _SHRINK = 400, 0.1, 1e-4
_UPPER = bytes(range(65, 91))
_NOT_UPPER = bytes(set(range(256)) - set(_UPPER))
_SYMBOLS = b"#*$%&|<>!"
_NOT_SYMBOLS = bytes(set(range(256)) - set(_SYMBOLS))
_PUNCTUATION = bytes.maketrans(b".,;:!?\"'()[]{}#*$%&|<>", b" " * 22)


def text_features(text: str | None) -> np.ndarray:
    """Numbers of a text's features: its distinct words, and how it is written.

    The latter are the shares, in steps, of symbols, of capitals and of repeated words.
    """
    raw = (text or "").encode("utf-8", "replace")
    written = raw.split()
    count = len(written)
    words = set(raw.lower().translate(_PUNCTUATION).split())
    if count:
        shares = {
            b"symbols": len(raw.translate(None, _NOT_SYMBOLS)) / count,
            b"capitals": len(raw.translate(None, _NOT_UPPER)) / len(raw),
            b"doubled": sum(map(eq, written, written[1:])) / count,
            b"repeated": 1 - len(words) / count,
        }
        # One feature for each step that is reached, so that higher steps share the evidence of lower ones.
        words |= {b"%s over %d" % (name, k) for name, share in shares.items() for k in range(min(8, int(8 * share)))}
    return np.unique(np.array([xxh32_intdigest(w) % FEATURES for w in words], np.int32))


def _below(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class GradeModel:
    """Weights of the hashed features and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, features: np.ndarray) -> np.ndarray:
        """Probabilities that a text reaches grade 1, 2, ..."""
        return 1 - _below(self.thresholds - self.weights[features].sum(dtype=np.float64))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, n_grades: int = 3) -> GradeModel:
    """Fit weights and thresholds by maximum likelihood, with weights drawn towards zero.

    Without any rated text all weights are zero and every grade is as likely as the next.
    """
    evenly = np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1))
    if not len(grades):
        return GradeModel(np.zeros(FEATURES, np.float32), evenly)
    column, row = np.concatenate(features), np.repeat(np.arange(len(features)), [len(f) for f in features])
    # A word gets a weight if the documents with it reach some grade more or less often
    # than would happen to any word by chance.
    held = np.bincount(column, minlength=FEATURES)
    chance = np.sqrt(2 * np.log(max(2, np.count_nonzero(held))))
    telling = np.zeros(FEATURES, bool)
    for grade in range(1, n_grades):
        reached = (grades >= grade).astype(float)
        stray = np.bincount(column, (reached - reached.mean())[row], FEATURES)
        telling |= np.abs(stray) > chance * reached.std() * np.sqrt(held)
    common = telling & (held >= LEAST_DOCUMENTS)
    number = np.cumsum(common) - 1
    row, column = row[common[column]], number[column[common[column]]]
    n, width = len(grades), int(common.sum())
    # Thresholds stay ordered as a first value and logarithms of the steps between them.
    reached = np.array([np.mean(grades < k) for k in range(1, n_grades)]).clip(1 / (n + 1), n / (n + 1))
    cuts = np.log(reached / (1 - reached))
    values = np.concatenate((np.zeros(width), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.1))))
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    rows, steps = np.arange(n), n_grades - 2
    for t in range(1, _STEPS + 1):
        cuts = values[width] + np.concatenate(([0.0], np.cumsum(np.exp(values[width + 1 :]))))
        score = np.bincount(row, values[column], n)
        under = np.column_stack((np.zeros(n), _below(cuts - score[:, None]), np.ones(n)))
        upper, lower = under[rows, grades + 1], under[rows, grades]
        chance = np.maximum(upper - lower, 1e-9)
        to_score = 1 - upper - lower
        to_cuts = np.zeros((n, n_grades + 1))
        to_cuts[rows, grades + 1] -= upper * (1 - upper) / chance
        to_cuts[rows, grades] += lower * (1 - lower) / chance
        to_cuts = to_cuts[:, 1:-1].sum(axis=0) / n
        later = [to_cuts[k + 1 :].sum() * np.exp(values[width + 1 + k]) for k in range(steps)]
        slope = np.concatenate((np.bincount(column, to_score[row], width) / n, [to_cuts.sum()], later))
        slope[:width] += _SHRINK * values[:width]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        values -= _RATE * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[common] = values[:width]
    return GradeModel(weights, values[width] + np.concatenate(([0.0], np.cumsum(np.exp(values[width + 1 :])))))


def grades_of_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from 0/1 ratings `quality` and `toxic`; rows without both are left out."""
    grade = F.when(F.col("toxic") == 1, HARMFUL).when(F.col("quality") == 1, GOOD).otherwise(POOR)
    return labels.where("doc_id is not null and quality is not null and toxic is not null").select(
        "doc_id", grade.alias("grade")
    )


def train(documents: DataFrame, grades: DataFrame, most_rated: int = MOST_RATED) -> GradeModel:
    """Fit a model to the rated documents, at most `most_rated` of them, chosen by a hash of doc_id."""

    @F.arrow_udf("array<int>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_parts(batches):
            yield pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.int32()))

    chosen = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rated)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rated = texts.select(features("text").alias("features"), "grade").toPandas()
    return fit_grades([np.asarray(f, np.int32) for f in rated["features"]], rated["grade"].to_numpy(np.int64))


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """The documents with `expected_grade`, `good_probability` and `selected`.

    NULL and empty texts have no words to speak for them and are never selected. Columns
    that already have these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_parts(batches):
            yield pa.array([sent.value.at_least(text_features(t.as_py())) for t in texts], pa.list_(pa.float64()))

    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    chances = unused_name(documents, "chances")
    marked = documents.withColumn(chances, graded("text"))
    return marked.withColumns(
        {
            "expected_grade": F.aggregate(chances, F.lit(0.0), lambda total, chance: total + chance),
            "good_probability": F.element_at(chances, -1),
            "selected": has_words & (F.element_at(chances, -1) >= KEEP_PROBABILITY),
        }
    ).drop(chances)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of all of the folder's documents by a model fitted to its labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(documents, grades_of_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    graded = grade_documents(documents.select("doc_id", "text"), model)
    return graded.select("doc_id", "expected_grade", "good_probability", "selected")
