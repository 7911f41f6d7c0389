"""The operators applied to the tables of a data folder, with production settings.

Each job takes (spark, folder) and reads ``documents``, ``labels``,
``benchmark`` or ``conversations`` from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import chat, contamination, curriculum, language, passages, phrases, quality, secrets, sharding, simhash, tokens, toxicity
from feedpulse.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def remainder(divisor: int):
    """A document's share of a split into ``divisor`` parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rotating_schedules(sources: list) -> dict:
    """Weights of 3, 1 and 2 in turn by source name: the heavy ones fade, the middling ones grow."""
    ordered = sorted(sources, key=lambda s: (s is None, s))
    kinds = ([(0.0, 4.5), (1.0, 1.5)], [(0.0, 1.0), (1.0, 1.0)], [(0.0, 1.0), (1.0, 3.0)])
    return {s: kinds[i % 3] for i, s in enumerate(ordered)}


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training order, taking one and a half times their words."""
    return curriculum.training_order(curriculum.mix(read(spark, folder, "documents"), rotating_schedules, share=1.5).drop("row"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a third of the labels is held out from training."""
    docs = read(spark, folder, "documents")
    weights = toxicity.train(docs, read(spark, folder, "labels").where(remainder(3) != 1))
    scored = docs.select("doc_id", (remainder(3) == 1).alias("held_out"), toxicity.toxicity(spark, weights)(F.col("text")).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.7).cast("int").alias("predicted"), "t.sentences")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a fifth of the labels is held out from training."""
    docs = read(spark, folder, "documents")
    model = language.train(docs.where(remainder(5) != 0), language.letter_pieces(tokenizer_file("piece_bpe_32k.model")))
    return docs.select("doc_id", (remainder(5) == 0).alias("held_out"), language.language_of(model, spark)(F.col("text")).alias("l")).select("doc_id", "held_out", "l.*")


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return passages.remove_repeated_passages(read(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    docs = read(spark, folder, "documents")
    scan = secrets.secret_scan(spark, *secrets.train(secrets.labelled_strings(docs)))
    return docs.select("doc_id", scan(F.col("text")).alias("s")).select("doc_id", "s.*").drop("redacted")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in tokens, and whether it exceeds a context of 1,024."""
    docs = read(spark, folder, "documents")
    counted = docs.select("doc_id", tokens.token_counts(docs, tokenizer_file("byte_bpe_50k.json"))(F.col("text")).alias("t"))
    return counted.select("doc_id", "t.*", (F.col("t.n_tokens") > 1024).alias("over_limit"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts, and whether it is kept."""
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", quality.quality(spark, quality.references(docs))(F.col("text")).alias("q")).select("doc_id", "q.*")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """A training example for every assistant turn of every conversation."""
    return chat.training_examples(read(spark, folder, "conversations"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds; one word in twenty makes it contaminated."""
    hits = contamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contamination.is_contaminated(hits).alias("contaminated"))


def place_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, ordered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "lang", "source"
    )
    placed = sharding.shards(docs, ["lang", "source", "size"], 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, folder, "documents"))
