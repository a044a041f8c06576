"""A corpus of documents made ready for training, in five stages.

Each stage takes all documents its predecessor kept; its result is written as a
table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.llm import decontamination, exact_dedup, pieces, simhash, toxicity
from partpulse.llm.queries import add_toxicity, default_model, training_texts
from partpulse.operators.suspects import mark_suspects
from partpulse.sources.tables import written


def _with_rows(docs: DataFrame) -> DataFrame:
    """Each text beside its whole row, so that columns an operator adds never replace one of the row's."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity below one half; the network learns from the labelled ones."""
    network = toxicity.fit(*training_texts(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic"))
    return add_toxicity(_with_rows(docs), network).where("score < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the newest; of rows repeated with their id, one."""
    decided = exact_dedup.dedupe(*exact_dedup.split_newest(docs)).select("doc_id", "kept", F.unhex("text_sha256").alias("digest"))
    # An id may be missing or stand for several texts, so a row is known by its id and its text.
    groups = written(decided.groupBy("doc_id", "digest", "kept").count().where("count > 1 or not kept"), "surplus-copies")
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    marked = mark_suspects(rows, F.xxhash64("row.doc_id", "digest"), groups.select(F.xxhash64("doc_id", "digest").alias("key")))
    suspects = marked.where("suspect")
    same = lambda found: suspects.digest.eqNullSafe(found.digest) & F.col("row.doc_id").eqNullSafe(found.doc_id)
    repeated = groups.where("kept")
    once = suspects.join(repeated, same(repeated), "left_semi").groupBy("digest").agg(F.first("row").alias("row"))
    others = suspects.join(groups, same(groups), "left_anti")
    return marked.where("not suspect").select("row").unionByName(others.select("row")).unionByName(once.select("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the oldest; one without an id only if no other is in the group."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")).alias("key")
    grouped = simhash.group_near_duplicates(docs.select(key, "text"), "key", shingle=3, distance=3)
    gone = written(grouped.where("key != component_id").select("key.doc_id", F.col("key.text").alias("text_hash")).distinct(), "near-copies")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    marked = mark_suspects(rows, F.xxhash64("row.doc_id", "text_hash"), gone.select(F.xxhash64("doc_id", "text_hash").alias("key")))
    suspects = marked.where("suspect")
    kept = suspects.join(gone, F.col("row.doc_id").eqNullSafe(gone.doc_id) & (suspects.text_hash == gone.text_hash), "left_anti")
    return marked.where("not suspect").select("row").unionByName(kept.select("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = decontamination.find_passages(_with_rows(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~decontamination.is_contaminated()).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    return pieces.encode_documents(docs, default_model())


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("benchmark passages", drop_contaminated), ("tokens", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
