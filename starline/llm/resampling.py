"""Drawing the documents that are most like a target corpus, by importance resampling.

Both corpora are counted in hashed buckets of words and word pairs. What a bucket gains
is how much more common it is in the target, and a document's weight is the mean gain of
its features. Adding Gumbel noise to the weights and taking the highest scores draws
without replacement, with chances that follow the weights.

The ranks are exact. Scores are sorted in parallel by regular sampling: every task sorts
its rows and gives samples at regular places, the sorted samples give splitters, and rows
are exchanged by the segment between two splitters that they belong to. Each segment is
sorted by itself, and the sizes of the segments before it turn places into ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.llm.batches import small_parts
from starline.llm.scratch import stored

#: Number of hashed feature buckets; a document's packed features hold two bytes each.
BUCKETS = 10_000
#: Documents with fewer words are not drawn.
LEAST_WORDS = 20
#: Percentage of the others that is drawn, and the seed of the noise.
PERCENT, SEED = 25, 7
#: About so many samples are taken in all, whatever the number of rows.
SAMPLES = 100_000
#: Lower-cases A-Z and turns the other ASCII characters but letters and digits into spaces.
_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: str | None) -> np.ndarray:
    """Buckets of all words and pairs of neighbouring words of a text, repeats included."""
    words = (text or "").encode("utf-8", "replace").translate(_PLAIN).split()
    singles = [*map(crc32, words)]
    # A checksum goes on where another ended, so a pair needs only its second word.
    pairs = [*map(crc32, [b" " + w for w in words[1:]], singles)]
    return (np.array(singles + pairs, np.uint32) % BUCKETS).astype("<u2")


def featurized(documents: DataFrame) -> DataFrame:
    """(doc_id, features): each row's packed feature buckets."""

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_parts(batches):
            yield pa.array([feature_buckets(t.as_py()).tobytes() for t in texts], pa.binary())

    return documents.select("doc_id", packed("text").alias("features"))


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows: one number per bucket reaches the driver program."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch["features"]:
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    per_task = features.select("features").mapInArrow(counted, "bucket long, n long")
    found = per_task.groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 0").collect()
    counts = np.zeros(BUCKETS, np.int64)
    for row in found:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed share in the target to that in the source."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(seed: int) -> Column:
    """Thousandfold Gumbel noise from a hash of the seed and the doc_id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def weighted(documents: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score) per document row; texts without words weigh 0."""
    features = stored(featurized(documents), "features")
    wanted = featurized(target.select(F.lit(0).alias("doc_id"), "text"))
    gains = documents.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(features), bucket_counts(wanted))
    )

    @F.arrow_udf("long")
    def weight(rows: pa.Array) -> pa.Array:
        found = (np.frombuffer(r.as_buffer(), "<u2") for r in rows)
        return pa.array([int(gains.value[f].sum()) // len(f) if len(f) else 0 for f in found], pa.int64())

    size = (F.octet_length("features") / 2).cast("long")
    rows = features.select("doc_id", size.alias("n_features"), weight("features").alias("weight"))
    return rows.withColumn("score", F.col("weight") + _noise(seed))


def _splitters(rows: DataFrame, order: list[Column], total: int, segments: int) -> list:
    """Up to segments - 1 rows that cut all rows, in this order, into segments of about one size."""
    step = max(1, total // SAMPLES)
    # The lower 33 bits of this id count the rows of one task.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    runs = rows.sortWithinPartitions(*order).withColumn("place", place)
    samples = runs.where(F.col("place") % step == step // 2).drop("place")
    # The samples are few by their definition, so one task may number them.
    numbered = samples.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    every = max(1, -(-total // step) // segments)
    return numbered.where(F.col("n") % every == 0).orderBy("n").limit(segments - 1).drop("n").collect()


def ranked(rows: DataFrame, most: int, total: int) -> DataFrame:
    """The rows with `rank`: 1 for the highest score, and so on to `most`; NULL for the others.

    `rows` has a long `doc_id` and `score`, and `total` is their number. Of equal scores the
    smaller doc_id comes first, NULL last. Rows alike in both are ranked in any order.
    """
    spark = rows.sparkSession
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    segments = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    splitters = _splitters(rows.select("score", "doc_id"), order, total, segments)
    last = np.iinfo(np.int64).max
    scores = np.array([-r["score"] for r in splitters], np.int64)
    ids = np.array([last if r["doc_id"] is None else r["doc_id"] for r in splitters], np.int64)

    @F.arrow_udf("int")
    def segment(score: pa.Array, doc_id: pa.Array) -> pa.Array:
        """Number of splitters up to each row."""
        both = np.concatenate([scores, -score.to_numpy(zero_copy_only=False)])
        placed = np.lexsort((np.concatenate([ids, doc_id.fill_null(last).to_numpy(zero_copy_only=False)]), both))
        before = np.empty(len(placed), np.int32)
        before[placed] = np.cumsum(placed < len(scores))
        return pa.array(before[len(scores) :])

    cut = stored(rows.withColumn("segment", segment("score", "doc_id")), "segments")
    # One row per segment: there are no more of them than shuffle partitions.
    sizes = {r["segment"]: r["count"] for r in cut.groupBy("segment").count().collect()}
    starts, before = [], 0
    for s in sorted(sizes):
        if before < most:
            starts.append((s, before))
        before += sizes[s]
    first = F.broadcast(spark.createDataFrame(starts, "segment int, before long"))
    # Only segments that reach into the wanted ranks are exchanged and sorted.
    place = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    sorted_rows = cut.join(first, "segment").withColumn("rank", F.when(place <= most, place).cast("long"))
    others = cut.join(first, "segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return sorted_rows.select(*rows.columns, "rank").unionByName(others.select(*rows.columns, "rank"))


def importance_ranks(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) per document row; rows with a rank are drawn.

    Drawn are `percent` of the documents with at least `least_words` words, rounded down.
    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    NULL texts have no words. doc_id is an integer; repeated rows are drawn one by one; an
    empty table gives an empty result, and an empty target leaves the choice to how rare a
    document's words are. Only the columns doc_id and text are read.
    """
    scored = stored(weighted(documents, target, seed), "scored")
    long_enough = F.col("n_features") >= 2 * least_words - 1
    able = scored.where(long_enough)
    total = able.count()
    return ranked(able, percent * total // 100, total).unionByName(
        scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    )


def drawn_documents(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; takes the options of `importance_ranks`."""
    drawn = importance_ranks(documents, target, **options).where("rank is not null").select("doc_id").distinct()
    return documents.join(stored(drawn, "drawn"), "doc_id", "left_semi").select(documents.columns)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents ranked by how well they and chance suit its benchmark texts."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return importance_ranks(documents, benchmark)
