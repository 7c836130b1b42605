"""Document fingerprints by consistent weighted sampling.

A document is the set of its words, weighted by how often each occurs. For each of SAMPLES draws every
word gets three random numbers that hang on the word and the draw alone: two from a gamma distribution and one uniform. They turn
the word's weight into a rank, and the lowest rank of a document is its sample. Two documents have
the same sample with a probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.

All work is done by built-in functions. Two versions of each document are sampled together, so that
words in both are ranked once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SAMPLES = 32
ROWS_PER_BUCKET = 250
MOST_BUCKETS = 1 << 16
#: Several small buckets make tasks of more even size than one large one.
ROWS_PER_TASK = 2000
_GAPS = r"[\x20\x09-\x0D]+"


def _ranks(draw: int) -> tuple[Column, Column]:
    """The lowest rank in draw `draw` among rows of column `term`, for the logarithmic weights `log_a` and `log_b`."""
    first, second = F.xxhash64("term", F.lit(2 * draw)), F.xxhash64("term", F.lit(2 * draw + 1))

    def uniform(bits: Column, start: int, size: int) -> Column:
        return (F.shiftrightunsigned(bits, start).bitwiseAND((1 << size) - 1) + 0.5) / float(1 << size)

    # Minus the logarithm of a product of two uniform numbers has the gamma distribution of shape 2.
    step = -F.log(uniform(first, 0, 32) * uniform(first, 32, 32))
    start = F.log(-F.log(uniform(second, 0, 21) * uniform(second, 21, 21)))
    shift = uniform(second, 42, 22)
    a, b = (F.min(start - step * (F.floor(F.col(w) / step + shift) - shift + 1)) for w in ("log_a", "log_b"))
    return a.alias(f"a{draw}"), b.alias(f"b{draw}")


def _sign(name: str) -> Column:
    """The samples a0, a1, ... or b0, b1, ... as 16 bits each, in hex; empty without words."""
    parts = [F.lpad(F.lower(F.hex(F.xxhash64(f"{name}{k}").bitwiseAND(0xFFFF))), 4, "0") for k in range(SAMPLES)]
    return F.when(F.col(f"{name}0").isNull(), F.lit("")).otherwise(F.concat(*parts))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints; two without words are alike."""
    same = sum(((F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4)).cast("double") for k in range(SAMPLES)), F.lit(0.0))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / SAMPLES)


def fingerprint_pairs(rows: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """Fingerprints of the text columns `a` and `b` of each row: the keys, fingerprint_a and fingerprint_b.

    `keys` must tell all rows apart. If the rows are already partitioned by some of the keys, nothing is shuffled.
    """
    def terms(text: str, own: int, other: int) -> Column:
        return F.transform(F.split(F.coalesce(F.col(text), F.lit("")), _GAPS), lambda w: F.struct(F.when(w != "", F.xxhash64(w)).alias("term"), F.lit(own).alias("a"), F.lit(other).alias("b")))

    # A text always has an element, if only an empty one, so no row is lost.
    exploded = rows.select(*keys, F.inline(F.concat(terms(a, 1, 0), terms(b, 0, 1))))
    weights = exploded.groupBy(*keys, "term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    weights = weights.select(*keys, "term", *[F.log(F.when(F.col("term").isNotNull() & (F.col(x) > 0), F.col(x))).alias(f"log_{x}") for x in "ab"])
    samples = weights.groupBy(*keys).agg(*[r for k in range(SAMPLES) for r in _ranks(k)])
    return samples.select(*keys, _sign("a").alias("fingerprint_a"), _sign("b").alias("fingerprint_b"))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with the text of the next one in descending order of id; after the last comes the first.

    Returns bucket, place (which tell all rows apart), doc_id, text, next_text and guest. NULL texts become empty, NULL ids
    come last, and rows of one id are ordered by their text. Rows with guest=true are copies: each bucket ends with the
    document that follows it, from the next bucket.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    ids = rows.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"))
    count = ids.count()
    buckets = max(1, min(MOST_BUCKETS, count // ROWS_PER_BUCKET))
    # Each bound is the largest id of its bucket. The exact largest id closes the last one.
    cuts = ids.select(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)] or [1.0], 10 * buckets).alias("cuts"), F.max("doc_id").alias("top")).first()
    if cuts["top"] is None:
        bounds = [0]
    else:
        bounds = sorted({*cuts["cuts"], cuts["top"]})
    last = len(bounds) - 1
    known = F.coalesce("doc_id", F.lit(-(1 << 63)))
    # As one text, the bounds are a single constant of the plan.
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")

    def step(at: Column, size: Column) -> Column:
        return at + F.when((at + size <= last) & (F.element_at(table, F.least(at + size, F.lit(last + 1))) < known), size).otherwise(0)

    # Binary search for the first bound that is not below the id.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, last.bit_length())))])
    own = F.aggregate(steps, F.lit(0), step)
    rows = rows.withColumn("own", own.cast("int"))
    closing = F.element_at(table, F.col("own") + 1) == known
    after = F.when(F.col("own") == last, 0).otherwise(F.col("own") + 1)
    places = F.when(closing, F.array(F.struct(F.col("own").alias("bucket"), F.lit(False).alias("guest")), F.struct(after.alias("bucket"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("own").alias("bucket"), F.lit(False).alias("guest")))
    )
    spread = rows.select("doc_id", "text", F.inline(places)).repartition(min(buckets, count // ROWS_PER_TASK + 1), "bucket")
    order = Window.partitionBy("bucket").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return spread.select("bucket", F.row_number().over(order).alias("place"), "doc_id", "text", F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"), "guest")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, an edited version of it and compare them, and it with the next document.

    The edited version has its last third (of the code points, rounded down) replaced by as many from the start of the
    next document. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    kept = F.char_length("text") - F.floor(F.char_length("text") / 3)
    edited = F.concat(F.substring("text", F.lit(1), kept.cast("int")), F.substring("next_text", F.lit(1), F.floor(F.char_length("text") / 3).cast("int")))
    pairs = with_next(docs, id_col, text_col).withColumn("edited", edited).drop("next_text")
    signed = fingerprint_pairs(pairs, ["bucket", "place"], "text", "edited")
    facts = pairs.select("bucket", "place", "doc_id", "guest", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    found = facts.join(signed, ["bucket", "place"])
    following = F.lead("fingerprint_a").over(Window.partitionBy("bucket").orderBy("place"))
    return found.withColumn("following", F.coalesce(following, "fingerprint_a")).filter("not guest").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.col("fingerprint_a").alias("fingerprint"),
        F.col("fingerprint_b").alias("edited_fingerprint"),
        likeness(F.col("fingerprint_a"), F.col("fingerprint_b")).alias("near_edited"),
        likeness(F.col("fingerprint_a"), F.col("following")).alias("near_next"),
    )
