"""Text-corpus jobs over a tables folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from udara.llm import (
    alignment,
    collocations,
    decontamination,
    language,
    licences,
    near_copies,
    neighbours,
    packing,
    quality,
    token_files,
    toxicity,
    warc,
)
from udara.llm.samples import remainder
from udara.llm.token_counts import TokenTotals
from udara.llm.tokens import BYTE_BPE_SPECIAL, byte_bpe
from udara.session import materialize, scratch_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _judged(held_out: Column, score: Column) -> list[Column]:
    return ["doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")]


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training."""
    documents, held_out = read(spark, tables_dir, "documents"), remainder("doc_id", 5) == 0
    model = toxicity.fit(documents.where(~held_out), read(spark, tables_dir, "labels"), ~held_out)
    return toxicity.score(documents, model).select(*_judged(held_out, F.col("toxicity")), "flagged")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text quality of every document; a third of the documents is held out of training."""
    documents, held_out = read(spark, tables_dir, "documents"), remainder("doc_id", 3) == 1
    model = quality.fit(documents.where(~held_out), read(spark, tables_dir, "labels"), ~held_out)
    return quality.score(documents, model).select(*_judged(held_out, F.col("quality_score")))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    documents, held_out = read(spark, tables_dir, "documents"), remainder("doc_id", 4) == 2
    found = language.identify(documents, language.fit(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document, and which one of the group to keep."""
    return near_copies.near_copies(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and packed into training sequences of 1024 tokens."""
    return packing.packed(read(spark, tables_dir, "documents"), byte_bpe(spark, special=BYTE_BPE_SPECIAL))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer, from a new set of totals."""
    totals = TokenTotals(spark, scratch_dir(spark, "token-totals"))
    totals.commit("documents", read(spark, tables_dir, "documents").withColumn("sign", F.lit(1)), byte_bpe(spark))
    return totals.totals()


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and which."""
    return decontamination.leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike they are."""
    return neighbours.edited_fingerprints(read(spark, tables_dir, "documents"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, with the licence family of each."""
    documents = read(spark, tables_dir, "documents")
    return licences.scan(documents, *licences.fit(documents))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back by their merged index.

    The pages carry no capture time, so each is taken as captured as many
    seconds after the start of 2024 as its id says.
    """
    captured = F.timestamp_seconds(F.lit(1_704_067_200) + F.col("page_id"))
    folder = scratch_dir(spark, "archives")
    runs = warc.write(read(spark, tables_dir, "pages").withColumn("captured", captured), folder)
    index = warc.merge_index(spark.read.schema(warc.INDEX).parquet(runs))
    index.write.parquet(f"{folder}/captures")
    records = materialize(warc.read(spark.read.schema(warc.INDEX).parquet(f"{folder}/captures"), folder))
    return warc.resolved(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from the searchable token files that the whole corpus was written to."""
    folder = scratch_dir(spark, "tokens")
    files = token_files.write(read(spark, tables_dir, "documents"), token_files.word_bpe(spark), folder)
    return token_files.read(files, folder)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer correspond in every document."""
    return alignment.aligned(read(spark, tables_dir, "documents"), alignment.tokenizers(spark))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(read(spark, tables_dir, "documents"))
