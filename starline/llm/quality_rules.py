"""Rule-based quality filter whose cutoffs follow each language and source.

Fixed cutoffs suit one kind of text. Here only the plainest junk meets fixed limits; the
rest is judged against documents of its own language and source. Their measures are
summed up in quantile sketches, which merge from source to language, so small sources
lean on their language, and cutoffs cost one pass at any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starline.llm.scratch import stored

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
_SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\r\x0b\x0c"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Measures judged against a document's peers: numerator per word, and the least spread
#: assumed, so that a group of near-equal documents doesn't reject small deviations.
MEASURES = {
    "symbols_per_word": ("n_symbols", 0.1),
    "word_length": ("word_chars", 1.0),
    "dup_lines_per_word": ("n_dup_lines", 0.01),
    "repeated_share": ("n_repeat_words", 0.1),
}
#: Cutoffs lie this many spreads (distance between the quartiles) beyond the quartiles.
FENCE_WIDTH = 3.0
#: A source's own quartiles and those of its whole language weigh the same at this many documents.
PRIOR_DOCUMENTS = 200
SKETCH_SIZE = 400


def count_repeated(words: list[bytes]) -> int:
    """Words inside a run of three words that the text has at least twice."""
    runs = list(zip(words, islice(words, 1, None), islice(words, 2, None), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    seen = Counter(runs)
    total, covered = 0, 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """Words, characters in them, symbols, repeated lines and repeated words of a whole text.

    Words are runs of anything but ASCII white space. NULL and empty texts count zero.
    """
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        count_repeated(words),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS]))
def _counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = [text_counts(t) for t in texts]
        yield pd.DataFrame({name: pd.Series(map(itemgetter(i), rows), dtype="int64") for i, name in enumerate(_COUNTS)})


def _quartiles(sketches: DataFrame) -> DataFrame:
    parts = F.array(F.lit(0.25), F.lit(0.75))
    return sketches.withColumns({m: F.kll_sketch_get_quantile_double(m, parts) for m in MEASURES})


def adaptive_cutoffs(counts: DataFrame) -> DataFrame:
    """(lang, source, documents, one [lower, upper] array per measure) from documents that met the fixed limits."""
    ratios = {m: F.col(of) / F.col("n_words") for m, (of, _) in MEASURES.items()}
    sketches = [F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES]
    valid = counts.where(~F.col("base_failed")).select("lang", "source", *[r.alias(m) for m, r in ratios.items()])
    by_source = stored(valid.groupBy("lang", "source").agg(F.count("*").alias("documents"), *sketches), "sketches")
    merged = [F.kll_merge_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES]
    by_lang = by_source.groupBy("lang").agg(*merged)
    own, wider = _quartiles(by_source).alias("own"), _quartiles(by_lang).alias("wider")
    weight = F.col("documents") / (F.col("documents") + PRIOR_DOCUMENTS)
    blended = [
        F.zip_with(f"own.{m}", f"wider.{m}", lambda a, b: a * weight + b * (1 - weight)).alias(m) for m in MEASURES
    ]
    quartiles = own.join(wider, F.col("own.lang").eqNullSafe(F.col("wider.lang"))).select(
        "own.lang", "source", "documents", *blended
    )

    def fence(measure: str, least: float) -> Column:
        low, high = F.col(measure)[0], F.col(measure)[1]
        width = FENCE_WIDTH * F.greatest(high - low, F.lit(least))
        return F.array(low - width, high + width)

    return quartiles.withColumns({m: fence(m, least) for m, (_, least) in MEASURES.items()})


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row per document row: its counts, base_failed, kept, and the measures that were out of bounds.

    A document fails outright with under 50 words or with over half of its words in
    repeated three-word runs. Any other is kept if each measure lies within the cutoffs
    of its language and source. NULL languages and sources form groups of their own;
    NULL and empty texts fail. Columns other than doc_id, text, lang and source are not
    read. Sketches hold a random choice of values in groups of more than a few hundred
    documents, so a document right at a cutoff may be judged otherwise in another run.
    """
    counted = documents.select("doc_id", "lang", "source", _counts("text").alias("counts"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    counts = stored(
        counted.select("doc_id", "lang", "source", "counts.*").withColumn("base_failed", failed), "counts"
    )
    cutoffs = stored(adaptive_cutoffs(counts), "cutoffs").withColumnsRenamed({"lang": "for_lang", "source": "for_source"})
    same = F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source"))
    broken = [
        F.when(~(F.col(of) / F.col("n_words")).between(F.col(m)[0], F.col(m)[1]), F.lit(m))
        for m, (of, _) in MEASURES.items()
    ]
    judged = counts.join(cutoffs, same, "left").withColumn(
        "broken_rules", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*broken)))
    )
    return judged.select(
        "doc_id",
        *_COUNTS,
        "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules",
        "lang",
        "source",
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, all columns kept; rows sharing a doc_id pass only together, rows without one go."""
    rejected = judge_documents(documents).where(~F.col("kept")).select("doc_id").distinct()
    return documents.where("doc_id is not null").join(rejected, "doc_id", "left_anti").select(documents.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each of the folder's documents."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
