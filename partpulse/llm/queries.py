"""The operators applied to the stored ``documents`` table with production settings.

Each function takes a session and the folder of tables and reads whole tables.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.llm import (alignment, decontamination, exact_dedup, language_model, licenses, phrases, pieces, quality, quality_rules, repeated_text,
                           sharding, simhash, toxicity)
from partpulse.llm.texts import add_columns

#: Labelled texts of each class that a classifier is fitted on, at most.
TRAINING_TEXTS = 2_000
#: Longer texts are not learned from, so that what is fitted in one place has a bound in bytes.
TRAINING_BYTES = 1 << 16
_SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def training_texts(docs: DataFrame, labels: DataFrame, label: str, held_in: F.Column | None = None,
                   most: int = TRAINING_TEXTS) -> tuple[list[bytes], np.ndarray]:
    """Texts of up to ``most`` ids of each class, picked by a hash of the id, and their labels.

    An id that several texts share gives one of them. Null texts count as empty; those above TRAINING_BYTES are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    usable = (usable if held_in is None else usable.where(held_in)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    picked = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= TRAINING_BYTES)
    rows = short.join(chosen, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.text.encode() for r in rows], np.array([r.label for r in rows])


def remainder(divisor: int) -> F.Column:
    """The fold of a document: crc32 of its id as text, modulo ``divisor``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def add_toxicity(docs: DataFrame, network: toxicity.Network) -> DataFrame:
    """``docs`` with ``score``, its toxicity."""
    sent = docs.sparkSession.sparkContext.broadcast(network)
    return add_columns(docs, "text", _SCORE, lambda: lambda texts: [toxicity.score_texts(texts, sent.value)])


def add_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, its quality."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    return add_columns(docs, "text", _SCORE, lambda: lambda texts: [quality.score_texts(texts, sent.value)])


def _scored(rows: DataFrame, held_out: F.Column) -> DataFrame:
    return rows.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and the places of the phrases that are always reported."""
    found = licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("matches", lambda m: m.priority == 0)
    starts = F.transform(base, lambda m: m.word.cast("long"))
    return found.withColumns({"base": base, "starts": starts}).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"),
        licenses.labels(F.col("base")).alias("base_labels"), licenses.labels(F.filter("matches", lambda m: m.kept | (m.priority == 0))).alias("labels"),
        licenses.confidence(F.col("matches")).alias("score"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document's words stands in the benchmark, and in which items."""
    found = decontamination.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", decontamination.words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    network = toxicity.fit(*training_texts(docs, _table(spark, folder, "labels"), "toxic", remainder(5) != 0))
    return _scored(add_toxicity(docs.select("doc_id", "text"), network), remainder(5) == 0)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, the newer half of the ids screened against the older."""
    return exact_dedup.dedupe(*exact_dedup.split_newest(_table(spark, folder, "documents").select("doc_id", "text")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How expected every document's words are in this corpus."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    weights = quality.fit(*training_texts(docs, _table(spark, folder, "labels"), "quality", remainder(3) != 1))
    return _scored(add_quality(docs.select("doc_id", "text"), weights), remainder(3) == 1)


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.assign_shards(_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back. The model lies in the folder TOKENIZER_DIR names."""
    return pieces.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    found = simhash.group_near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with cutoffs from the texts of their language and source."""
    return quality_rules.apply_rules(_table(spark, folder, "documents"))


def groups_digest(aligned: alignment.Alignment) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3`` with token ids; empty without tokens."""
    digits = np.array([f"{i}," for i in range(1 << 16)], "S6").view(np.uint8).reshape(-1, 6)
    before = lambda cuts: np.concatenate([[0], cuts]).astype(np.int64)
    a_cuts, b_cuts = before(aligned.a_cuts), before(aligned.b_cuts)
    ids = np.empty(len(aligned.a) + len(aligned.b), np.int64)
    ids[np.arange(len(aligned.a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = aligned.a
    ids[np.arange(len(aligned.b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = aligned.b
    spelled = digits[ids]
    used = spelled != 0
    ends = np.cumsum(used.sum(1))
    packed = spelled[used]
    packed[ends[a_cuts[1:] + b_cuts[:-1] - 1] - 1] = ord("|")
    packed[ends[a_cuts[1:] + b_cuts[1:] - 1] - 1] = ord(";")
    edges = np.append(0, ends)[aligned.a_texts + aligned.b_texts].tolist()
    packed = packed.tobytes()
    return [hashlib.sha256(packed[start:end - 1]).hexdigest() if end > start else "" for start, end in zip(edges, edges[1:])]


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers cut every document, and how usual its links are. Their files lie in the folder TOKENIZER_DIR names."""
    found = alignment.link_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), default_model(),
                                     describe=(T.StructField("groups_sha256", T.StringType()), groups_digest))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stand together far more often than chance would have it."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))
