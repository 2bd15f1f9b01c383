"""From raw documents to token ids: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.llm import byte_bpe, decontamination, near_duplicates, quality, sentence_spans
from canopia.llm.storage import stored
from canopia.sources.tables import read_table

#: Documents are dropped only below this probability of good quality.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality."""
    judged = quality.judge(docs, read_table(spark, sf_dir, "labels"))
    return judged.where(F.col("quality_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences.

    Documents without an id stay. Equal rows are reduced to one.
    """
    groups = near_duplicates.near_duplicates(docs)
    gone = groups.where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    same = F.col("doc_id").cast("long") == F.col("_gone")
    rest = docs.join(gone, same, "left_anti")
    again = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return rest.dropDuplicates() if again else rest


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing remains goes."""
    cut = sentence_spans.remove_repeats(docs)
    return _changed(cut, F.col("n_removed") > 0, docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark; a document of which nothing remains goes."""
    found = decontamination.find_spans(docs, read_table(spark, sf_dir, "benchmark"))
    return _changed(decontamination.remove_spans(found), F.size("spans") > 0, docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode(docs).drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


def _changed(docs: DataFrame, changed, columns: list[str]) -> DataFrame:
    """Drop changed documents that are blank now, and count the characters of the others anew."""
    docs = docs.where(~changed | F.col("text").rlike(r"\w"))
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        docs = docs.withColumn("n_chars", F.when(changed, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return docs.select(*columns)


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
