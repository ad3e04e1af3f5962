"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. It works on
all documents that the stage before it kept, written as Parquet in between.
``tables_dir`` holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from udara.llm import decontamination, language, near_copies, packing, quality
from udara.llm.jobs import read
from udara.llm.tokens import byte_bpe
from udara.session import scratch_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more."""
    model = quality.fit(docs, read(spark, tables_dir, "labels"), F.lit(True))
    return quality.score(docs, model).where("quality_score >= 0.5").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the classifier knows, likelier than all others together."""
    found = language.identify(docs, language.fit(docs))
    return found.where((F.col("language") != language.UNKNOWN) & (F.col("language_score") >= 0.5)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; of repeated rows one stays, too."""
    copies = near_copies.near_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontamination.leaks(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents that are left, packed into training sequences."""
    return packing.packed(docs, byte_bpe(spark))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; what each keeps is written to the shared folder."""
    docs, folder = read(spark, tables_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
