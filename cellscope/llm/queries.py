"""Ready-made jobs over a folder of tables: each takes the session and the folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import (
    decontamination,
    fill_in_middle,
    html_text,
    minhash_dedup,
    packing,
    periodic_runs,
    pitman_yor,
    quality_classifier,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    token_index,
    tokens,
    warc,
)
from cellscope.session import job_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def held_out() -> "F.Column":
    """A fifth of the documents, chosen by their ids, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    labels = _table(spark, base, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.score(docs, quality_classifier.fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source, with their statistics."""
    return quality_rules.reject_outliers(_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in passages of 20 words that stand earlier too, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(_table(spark, base, "documents").select("doc_id", "text"), length=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of each document lie in strings of 50 that an earlier document has, and a digest of the rest."""
    cut = suffix_dedup.remove_repeated_bytes(_table(spark, base, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of nearly equal documents that each one belongs to, and which one of the group to keep."""
    docs = _table(spark, base, "documents")
    return minhash_dedup.near_duplicates(docs, width=3, percent=85, collections=14, rows=3)


def tokenizer() -> str:
    """The tokenizer file that the jobs use, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, storing equal ones once, and list what the archives hold."""
    return warc.archive_pages(_table(spark, base, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents, and tell where each one lies in the files, with a checksum."""
    return token_index.index_tokens(_table(spark, base, "documents"), tokenizer())


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, base, "pages")).withColumn("n_chars", F.length("text"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold which test items of the benchmark, and how much of them."""
    return decontamination.find_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 to 8,192 tokens."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return packing.pack(tokens.count_tokens(docs, tokenizer()))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: how many, the one with most repeats, and digests of all and of what they leave."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # Runs come by start and period, so the first of equals stays.
    best = F.expr(
        "reduce(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) -> "
        "if(best is null or r.length * best.period > best.length * r.period, r, best))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def middle_filling(spark: SparkSession, base: str) -> DataFrame:
    """Rearrange half of the documents for fill-in-the-middle training; digests of the new texts and of the way back."""
    docs = _table(spark, base, "documents").select("doc_id", "text", fill_in_middle.has_mark().alias("marked"))
    folder = job_dir(spark, "frames")
    fill_in_middle.store_frames(docs).write.parquet(folder)
    moved = fill_in_middle.rearrange(fill_in_middle.choose_cuts(spark.read.parquet(folder)))
    return fill_in_middle.digests(moved).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is under a language model learned from nine tenths of them."""
    tenth = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = _table(spark, base, "documents").select("doc_id", "text", (~tenth).alias("learn"))
    return pitman_yor.score(docs).select(
        "doc_id", tenth.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
