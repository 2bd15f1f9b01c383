"""Named jobs over the text corpus: each takes the session and the folder with the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.llm import (
    byte_bpe,
    chat_roles,
    decontamination,
    lexical_search,
    near_duplicates,
    quality,
    sentence_spans,
    site_text,
    toxicity,
    vector_graph,
    vector_topk,
    warc,
)
from canopia.session import job_dir, run_id
from canopia.sources.tables import read_table


def _page_id(uri: str) -> Column:
    return F.expr(f"try_cast(regexp_extract({uri}, '^<urn:page:(.*)>$', 1) as bigint)")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read these back, and list what each record holds or refers to."""
    path = f"{job_dir(spark, 'archives')}/{run_id()}"
    warc.write_archives(read_table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path).where("gap is null")
    revisit = F.col("record_type") == "revisit"
    digest = F.regexp_replace(F.col("headers")["WARC-Payload-Digest"], "^sha256:", "")
    length = F.col("headers")["Payload-Length"].cast("long")
    return records.select(
        _page_id("record_id").alias("page_id"),
        F.when(revisit, length).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, digest).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        _page_id("headers['WARC-Refers-To']").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_graph.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again, and return digests of both."""
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labels is never learnt from, to measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score(read_table(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_spans(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that an earlier document, or an earlier place, already holds."""
    cut = sentence_spans.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "text", "n_removed", (F.col("n_removed") > 0).alias("repeats"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    found = site_text.extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=2)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior probability of good quality for all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged = quality.judge(docs, read_table(spark, folder, "labels"))
    return judged.select("doc_id", "source", "lang", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations in legal role order, rendered turn by turn."""
    return chat_roles.format_chat(read_table(spark, folder, "conversations"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of largest inner product for every fiftieth one, over components in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_topk.search(vectors, vectors.where("vec_id % 50 = 0"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, weighted by how rare the shared words are."""
    return lexical_search.rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
