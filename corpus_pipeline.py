"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of the other tables.
All but the last return documents in the columns they came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import decontamination, minhash_dedup, packing, quality_classifier, substring_dedup, tokens
from cellscope.llm.queries import tokenizer
from cellscope.session import job_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def drop_bad_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that are good with a probability of at least 0.3."""
    labels = _table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    # A score that the documents bring along is put aside meanwhile.
    aside = docs.withColumnsRenamed({"score": "_own_score"})
    good = quality_classifier.score(aside, quality_classifier.fit(docs, labels)).filter("score >= 0.3")
    return good.drop("score").withColumnsRenamed({"_own_score": "score"}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones."""
    extra = minhash_dedup.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 40 words and more that an earlier document has; documents that are nothing else go."""
    cut = substring_dedup.remove_repeats(docs, length=40, anchor=15).filter("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold a test item of the benchmark."""
    held = decontamination.find_items(docs, _table(spark, base, "benchmark")).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place the documents in training sequences of 2,048, 4,096 or 8,192 tokens."""
    return packing.pack(tokens.count_tokens(docs.select("doc_id", "text"), tokenizer()))


STAGES = [
    ("quality classifier", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next one reads it."""
    folder, docs = job_dir(spark, "pipeline"), _table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
