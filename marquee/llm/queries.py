"""The operators over the corpus tables of a folder, one function of (spark, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import lexical_search
from marquee.llm.decontamination import build_index, search_index
from marquee.llm.filter_audit import audit_orders, failed_filters
from marquee.llm.main_text import extract_main_text
from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import near_duplicate_classes
from marquee.llm.packing import pack_documents
from marquee.llm.quality import score_quality
from marquee.llm.repeated_runs import remove_repeated_runs
from marquee.llm.sharding import shuffle_into_shards
from marquee.llm.token_files import read_token_files, write_token_files
from marquee.llm.tokens import read_tokenizer
from marquee.llm.url_rules import judge_urls
from marquee.llm.vector_search import top_inner_products
from marquee.operators.ranking import number_rows
from marquee.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document after a uniform shuffle, with its size and a checksum of its text."""
    placed = shuffle_into_shards(table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """The extent and checksum of each document's tokens, read back from compressed token files."""
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items those are."""
    index = build_index(table(spark, folder, "documents")).checkpoint()
    found = search_index(index, table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the passages that occurred earlier."""
    return remove_repeated_runs(table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many texts it is similar to."""
    return near_duplicate_classes(table(spark, folder, "documents")).drop("row", "first_row")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


#: Hosts and paths with their verdicts.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out)
    scored = score_quality(table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove at each step of all their orders, per language, with the good and toxic documents lost."""
    marks = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(failed_filters(table(spark, folder, "documents")).join(marks, "doc_id", "left"), losses=["good", "toxic"])


#: The weights that sources have in turn, in the order of their names.
SOURCE_WEIGHTS = [5, 2, 1]


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives every source its weight."""
    docs = table(spark, folder, "documents")
    sources = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (1 + (F.col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int"))
    return mix_sources(docs, sources.select("source", weight.alias("weight"))).select("doc_id", "size", "source_size", "target", "taken")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    path = new_work_dir(spark, "lexical-index")
    lexical_search.build_index(table(spark, folder, "documents"), path)
    return lexical_search.rank_documents(spark, path, table(spark, folder, "benchmark"))
