"""Shards of bounded size by extendible hashing.

A document's bucket is given by the first bits of its hash. Only buckets over the byte limit split on
one more bit, until each fits. Documents keep their shard when unrelated buckets split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.operators.graph import IterationStore

SHARD_BYTES = 64 << 20


def _prefix(bits: int) -> Column:
    """The first bits of the hash as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add `shard` (name of the shard) and `shard_bytes` (UTF-8 bytes of all texts in its bucket) to documents.

    The texts of a shard add up to `limit` bytes at most; a longer text has a shard of its own. Equal rows
    have equal hashes, which no further bit can part: if they are over the limit together, they are dealt to
    several shards by their place in the input. NULL texts count as empty. Existing columns named shard or shard_bytes are replaced.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    store = IterationStore(docs.sparkSession, "sharding")
    docs = docs.drop("shard", "shard_bytes")
    size, mark = F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long"), F.xxhash64(docs[id_col], docs[text_col])
    active = store.save(docs.select(mark.alias("hash"), size.alias("bytes")))
    total = active.agg(F.sum("bytes")).first()[0] or 0
    # Below this depth the mean bucket is over the limit.
    first = bits = max(0, math.floor(math.log2(max(1, total / limit))))
    leaves = []
    while True:
        sums = active.groupBy(_prefix(bits).alias("bucket")).agg(
            F.sum("bytes").alias("shard_bytes"), F.max("bytes").alias("largest"), (F.min("hash") == F.max("hash")).alias("equal")
        )
        sums = store.save(sums.withColumn("fits", (F.col("shard_bytes") <= limit) | F.col("equal")))
        leaves.append(sums.filter("fits").withColumn("bits", F.lit(bits)))
        over = sums.filter("not fits")
        if over.isEmpty():
            break
        rest = store.save(active.withColumn("bucket", _prefix(bits)).join(over.select("bucket"), "bucket", "left_semi").drop("bucket"))
        store.release(active)
        active, bits = rest, bits + 1
    directory = leaves[0]
    for more in leaves[1:]:
        directory = directory.union(more)
    directory = store.save(directory)
    for table in (active, *leaves):
        store.release(table)

    first_bits = F.expr(f"shiftrightunsigned(bucket, bits - {first})") if first else F.lit(0).cast("long")
    directory = directory.select(first_bits.alias("entry"), "bucket", "bits", "shard_bytes", "largest", "equal")
    place = F.monotonically_increasing_id()
    rows = docs.withColumns({"hash": mark, "place": place}).withColumn("entry", _prefix(first))
    own = F.when(F.col("bits") == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftrightunsigned(hash, 64 - bits)"))
    name = F.when(F.col("bits") == 0, F.lit("all")).otherwise(F.lpad(F.bin("bucket"), F.col("bits"), F.lit("0")))
    # Of any run of so many rows, the equal ones fit one shard.
    run = F.greatest(F.lit(1), F.floor(limit / F.greatest(F.lit(1), "largest")))
    page = F.concat_ws("-", name, F.shiftright("place", 33), F.floor(F.col("place").bitwiseAND((1 << 33) - 1) / run))
    several = F.col("equal") & (F.col("shard_bytes") > limit) & (F.col("shard_bytes") > F.col("largest"))
    found = rows.join(directory, "entry").filter(own == F.col("bucket"))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], F.when(several, page).otherwise(name).alias("shard"), "shard_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one Parquet file in a folder of its own."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
