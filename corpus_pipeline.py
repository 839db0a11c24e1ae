"""Corpus pipeline: from raw documents to a clean, weighted training mix.

Each stage takes (spark, docs, sf_dir) and returns documents; `run` writes every
stage's result to the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyclock.llm import contamination, mixing, quality, repeats, simhash
from replyclock.llm.texts import read_table

#: Quality scores from which a document stays.
MIN_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = quality.learnable_labels(read_table(spark, sf_dir, "labels"))
    network = quality.fit(read_table(spark, sf_dir, "documents"), labels)
    return quality.score(docs, network).filter(F.col("quality_score") >= MIN_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group. Rows are told apart by id and text, so missing and repeated ids lose nothing else."""
    rows = docs.withColumn("_row", contamination.row_key())
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    copies = Window.partitionBy("_row").orderBy("_row")  # whole rows that repeat
    return rows.join(kept, "_row", "left_semi").withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy", "_row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that also stand elsewhere out of the texts; a document stays even if nothing is left of it."""
    return repeats.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = contamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    hit = found.filter(contamination.is_contaminated()).select("row").distinct()
    return docs.withColumn("_row", contamination.row_key()).join(hit, F.col("_row") == F.col("row"), "left_anti").drop("_row")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target weights of source, language and topic."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder, docs = f"{folder.rstrip('/')}/corpus-{uuid.uuid4()}", read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
