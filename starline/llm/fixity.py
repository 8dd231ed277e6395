"""Fixity audit of web archives: find damaged records by comparing Merkle trees of two replicas.

Every record's stored bytes are hashed. Hashes of the records in a range of offsets are
hashed again, then those of neighbouring ranges, up to one root per archive. Replicas
with equal roots are equal; below unequal ones only the branches that differ are looked
at, down to the damaged records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.llm.scratch import stored

#: Bytes that the smallest ranges span, and how many ranges make up one on the next level.
RANGE_BYTES, BRANCHES = 1 << 16, 16
_READ_AHEAD = 8 << 20


def record_hashes(index: DataFrame, replica: str) -> DataFrame:
    """(archive, offset, length, digest) of the records that `index` lists, as the replica stores them.

    `index` has each record's archive (a file name), offset and length in bytes, as web
    archive indexes do. Bytes are read in order, some MB at a time. The digest is NULL if
    the file is missing or ends before the record does.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(replica)
        name, file, size, start, block = None, None, 0, 0, b""
        for batch in batches:
            digests = []
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if archive != name:
                    name, start, block = archive, 0, b""
                    try:
                        file = files.open_input_file(f"{root}/{archive}")
                        size = file.size()
                    except FileNotFoundError:
                        size = 0
                if offset + length > size:
                    digests.append(None)
                    continue
                if not start <= offset <= offset + length <= start + len(block):
                    start, block = offset, file.read_at(min(max(length, _READ_AHEAD), size - offset), offset)
                digests.append(hashlib.sha256(block[offset - start : offset - start + length]).hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], schema=schema)

    kinds = [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
    schema = pa.schema([*kinds, ("digest", pa.string())])
    valid = index.where("archive is not null and offset >= 0 and length >= 0")
    # An archive may be large: its records are dealt out by ranges, in the order of the file.
    ordered = valid.select("archive", F.col("offset").cast("long"), F.col("length").cast("long"))
    ordered = ordered.distinct().repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, "archive string, offset long, length long, digest string")


def _combined(parts: Column) -> Column:
    """One hash of (place, digest) pairs in order of place."""
    texts = F.transform(F.array_sort(parts), lambda p: F.concat_ws(":", p["place"], p["digest"]))
    return F.sha2(F.array_join(texts, "\n"), 256)


def merkle_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """Tables (archive, place, digest) from the records up to the roots, `levels` above them.

    A range holds few records or ranges, whatever the archive's size, so no group grows.
    """
    place = F.col("offset").alias("place")
    tree = [stored(records.select("archive", place, F.coalesce("digest", F.lit("missing")).alias("digest")), "level")]
    for level in range(levels):
        above = F.floor(F.col("place") / (BRANCHES if level else RANGE_BYTES)).cast("long")
        ranges = tree[-1].groupBy("archive", above.alias("above"))
        nodes = ranges.agg(_combined(F.collect_list(F.struct("place", "digest"))).alias("digest"))
        tree.append(stored(nodes.withColumnRenamed("above", "place"), "level"))
    return tree


def damaged_records(index: DataFrame, replica: str, other: str) -> DataFrame:
    """(archive, offset, digest, other_digest) of the records in which the two replicas differ.

    A digest is "missing" where a replica lacks the record. Rows of the index without an
    archive, offset or length are no records; repeated rows count once; an empty index
    gives no rows.
    """
    index = stored(index.select("archive", "offset", "length"), "index")
    end = index.agg(F.max(F.col("offset") + F.col("length"))).first()[0] or 0
    levels, span = 1, RANGE_BYTES
    while span < end:
        levels, span = levels + 1, span * BRANCHES
    one, two = (merkle_tree(record_hashes(index, r), levels) for r in (replica, other))
    differing = None
    for level in range(levels, -1, -1):
        theirs = two[level].withColumnRenamed("digest", "other_digest")
        mine = one[level]
        if differing is not None:
            above = F.floor(F.col("place") / (BRANCHES if level else RANGE_BYTES)).cast("long")
            suspects = differing.select("archive", F.col("place").alias("above"))
            mine, theirs = (t.withColumn("above", above).join(suspects, ["archive", "above"], "left_semi").drop("above") for t in (mine, theirs))
        compared = mine.join(theirs, ["archive", "place"], "full")
        differing = stored(compared.where(~F.col("digest").eqNullSafe(F.col("other_digest"))), "differing")
    return differing.withColumnRenamed("place", "offset")
