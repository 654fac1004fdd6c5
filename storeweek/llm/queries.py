"""The operators applied to a folder of tables, each over its whole table.

Every function takes (spark, folder) and returns one row per input row (or piece,
or conversation), with digests of what the operator put out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeweek.llm.bpe import decode_ids, encode_texts
from storeweek.llm.class_lm import score_texts, train_class_model
from storeweek.llm.decontamination import contaminated, mark_benchmark_passages
from storeweek.llm.divergence import source_divergence
from storeweek.llm.embedding_links import link_embeddings
from storeweek.llm.language_id import identify_languages, train_language_model
from storeweek.llm.ngram_join import link_documents
from storeweek.llm.packing import pack_documents
from storeweek.llm.quality import score_quality, train_quality_model
from storeweek.llm.resampling import resample
from storeweek.llm.sharding import shard_documents
from storeweek.llm.warc import read_archives, write_archives
from storeweek.session import scratch_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty contiguous shards with near-equal bytes."""
    return shard_documents(table(spark, folder, "documents"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding thirteen-word passages of the benchmark items."""
    found = mark_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return contaminated(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def left_out(key: str, folds: int, fold: int) -> Column:
    """True for the rows whose key belongs to the fold kept out of training."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds."""
    docs = table(spark, folder, "documents")
    model = train_language_model(docs.where(~left_out("doc_id", 5, 0)), "lang")
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", left_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens, by the 49k word vocabulary."""
    return pack_documents(table(spark, folder, "documents"), word_tokenizer(), end_id=1, length=4096)


def word_tokenizer() -> str:
    """The 49k word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~left_out("doc_id", 4, 2))
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", left_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word n-gram sets are at least 85 percent alike."""
    return link_documents(table(spark, folder, "documents"), width=4, percent=85)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return link_embeddings(table(spark, folder, "embeddings"), threshold=0.9)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives, then read back from them."""
    archives = scratch_root(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives, date="2026-01-01T00:00:00Z")
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return (
        read_archives(spark, archives)
        .where("last")
        .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a class model learned from four of five folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model, counts = train_class_model(docs.where(~left_out("doc_id", 5, 1)))
    return score_texts(docs, model, counts).select(
        "doc_id",
        left_out("doc_id", 5, 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def byte_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids, and of the text that they decode to."""
    decoded = decode_ids(encode_texts(table(spark, folder, "documents"), byte_tokenizer()), byte_tokenizer())
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source apart from its language and from the language's other sources."""
    return source_divergence(table(spark, folder, "documents"), least_documents=3, top=200)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn to resemble the benchmark texts."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10)
