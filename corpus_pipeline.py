"""From raw documents to a training mix, one stored stage after another.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` from ``folder``,
writes each stage's documents to the checkpoint folder and returns the last
stage's.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import contamination, curriculum, jobs, language, secrets, simhash
from feedpulse.llm.text import join_keys, row_key
from feedpulse.sources.sinks import checkpoint_dir, durable


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language, which have no letter, and fill in the language where none is stored."""
    model = language.train(docs, language.letter_pieces(jobs.tokenizer_file("piece_bpe_32k.model")))
    predict = language.language_of(model, spark).asNondeterministic()  # keeps Spark from scoring once for the filter and once more for the column
    found = docs.select(F.struct("*").alias("doc"), predict(F.col("text"))["lang_pred"].alias("lang")).where("not lang <=> 'und'")
    return found.select(*[F.coalesce("doc.lang", "lang").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id. Repeated rows are copies too."""
    groups = simhash.near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    rows = durable(groups.groupBy("doc_id").agg(F.first("component_id").alias("kept"), F.count("*").alias("n")).where("n > 1 or doc_id != kept"))
    repeated = durable(rows.where("doc_id = kept").select("doc_id"))
    once = join_keys(docs, rows.select("doc_id"), "left_anti")
    return once.union(join_keys(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which one word in twenty or more is benchmark text."""
    hits = contamination.contained_items(docs.select(row_key().alias("doc_id"), "text"), jobs.read(spark, folder, "benchmark"))
    return join_keys(docs, durable(hits.where(contamination.is_contaminated(hits)).select("doc_id")), "left_anti")


def free_of_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    scan = secrets.secret_scan(spark, *secrets.train(secrets.labelled_strings(docs)))
    clean = docs.withColumn("text", F.coalesce(scan(F.col("text"))["redacted"], F.col("text")))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def training_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix in training order: a row for each use of a document, with its position and the words to take.

    ``mix_position`` and ``mix_words`` of an earlier mix are replaced.
    """
    docs = docs.drop("mix_position", "mix_words")
    mixed = curriculum.mix(docs, jobs.rotating_schedules, share=1.5, columns=docs.columns)
    uses = mixed.select("doc_id", "row", F.explode("copies").alias("use")).select("doc_id", "row", "use.*")
    return curriculum.training_order(uses).select("row.*", F.col("position").alias("mix_position"), F.col("words").alias("mix_words"))


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("secrets", free_of_secrets),
    ("mixing", training_order),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; a new folder each time, so reruns don't meet.

    The folders ``corpus-*`` stay, as the result is read from one of them; an
    expiry rule of the checkpoint storage can remove old ones.
    """
    docs = jobs.read(spark, folder, "documents")
    out = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
