"""Runnable jobs over a folder with the tables `documents`, `benchmark` and `labels` as Parquet.

Each job takes (spark, data_dir) and covers all rows and whole texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.llm.decontaminate import find_leaks
from waypoint.llm.fingerprints import compare_with_next
from waypoint.llm.language_id import fit_language_model, predict_languages
from waypoint.llm.lm_score import score_texts
from waypoint.llm.manifest import add_proofs, fold_proof, record_digest, siblings
from waypoint.llm.mixing import mix_sources
from waypoint.llm.near_duplicates import near_duplicate_groups
from waypoint.llm.pseudonyms import pseudonymise
from waypoint.llm.repeated_text import cut_repeats
from waypoint.llm.sharding import shard_documents
from waypoint.llm.token_counts import count_tokens
from waypoint.llm.toxicity import fit_chain, score_toxicity
from waypoint.llm.vector_codes import encode_vectors


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document to train on, and when: one and a half passes over all words, none over two."""
    mixed = mix_sources(documents(spark, data_dir), keep=["doc_id"])
    first = F.element_at(F.transform("copies", lambda c: c["position"]), 1)
    plan = mixed.select("doc.doc_id", "size", "source_size", "target", "taken", F.when(F.size("copies") > 0, first).alias("position"))
    # Documents that the mix leaves out have no position; the hash deals them out.
    return plan.orderBy(F.asc_nulls_last("position"), F.xxhash64("doc_id"))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts with personal data replaced. The key comes from the setting spark.waypoint.pseudonymKey.

    Without it a key that everybody can read here is used, and secret_key is false: such a result is for trials and must not be handed on.
    """
    key = spark.conf.get("spark.waypoint.pseudonymKey", None)
    replaced = pseudonymise(documents(spark, data_dir).select("doc_id", "text"), key or "trial")
    return replaced.withColumn("secret_key", F.lit(bool(key)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return shard_documents(docs).select("doc_id", "n_bytes", "shard", "shard_bytes")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    return near_duplicate_groups(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those that name theirs."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    model = fit_language_model(docs.filter("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word-piece tokens of each document. The vocabulary lies in the folder TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(documents(spark, data_dir).select("doc_id", "text"), vocabulary).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document, learned from about six sevenths of them."""
    docs = documents(spark, data_dir).select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers or names."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of each document, and whether it counts as toxic."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    chain = fit_chain(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ["quality", "toxic"])
    return score_toxicity(docs, chain).drop("text").withColumn("toxic", F.col("toxic_score") > 0.5)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, of an edited version of it, and how alike it is to that and to the next document."""
    return compare_with_next(documents(spark, data_dir))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in the manifest of all, and whether a delivered copy still matches it.

    To show what the manifest detects, every second document is delivered without its line breaks.
    """
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = documents(spark, data_dir).select(*names)
    delivered = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", record_digest(*names).alias("leaf"), delivered.alias("text"), "lang", "n_chars")
    found = add_proofs(leaves.select("doc_id", "source", "leaf", record_digest(*names).alias("delivered_leaf")))
    folded = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"), fold_proof(F.col("delivered_leaf"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-digit code for each embedding, what it loses, and what all embeddings of its label lose."""
    coded, books = encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e)
    found = coded.select("vec_id", "label", code.alias("code"), error.alias("error"))
    sums = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = found.join(sums, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands elsewhere, 400 bytes or more at a time, and a digest of the rest."""
    cut = cut_repeats(documents(spark, data_dir).select("doc_id", F.octet_length("text").alias("n_bytes"), "text"), keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    n_bytes = F.coalesce("n_bytes", F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
