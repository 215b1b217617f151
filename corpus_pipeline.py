"""From raw documents to packed training sequences.

Five stages, each a function of (spark, documents, tables folder): drop toxic
documents, keep one of each group of near duplicates, cut repeated passages, mix
the sources to their weights, and pack what is left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm import mixing, near_duplicates, packing, repeats, toxicity
from lineforge.operators.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the ``labels`` table scores below one half."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.train(docs, toxicity.training_labels(labels))
    return toxicity.score_texts(docs.select(COLUMNS), model).where("score < 0.5").select(COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; of repeated rows, one."""
    # Ids can be missing or shared by different texts, so a hash of all columns tells the rows apart.
    rows = docs.select(*COLUMNS, F.xxhash64(*COLUMNS, *[F.col(c).isNull() for c in COLUMNS]).alias("row"))
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = groups.distinct().join(rows.select("row", "doc_id").distinct(), "row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(materialize(kept.select("first.row"), "kept-rows"), "row").dropDuplicates(["row"]).select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that occur elsewhere; texts without any are left as they are."""
    cut = repeats.remove_repeats(docs.select(*COLUMNS, F.col("text").alias("whole")))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("whole"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the last time maybe only their first words, joined by one space."""
    sized = docs.select(*COLUMNS, F.array("source").alias("sources"), mixing.word_count(F.col("text")).alias("size"))
    taken = mixing.plan_mix(sized).where("taken > 0")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), times)))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(mixing.WORD), F.lit(0)), F.lit(1), words), " ")
    text = F.when(words < F.col("size"), first).otherwise(F.col("text"))
    return copies.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, each result written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
