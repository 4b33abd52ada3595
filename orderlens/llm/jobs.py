"""The text operations as jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import new_table_path
from orderlens.llm.context_mixing import score_texts
from orderlens.llm.decontamination import find_benchmark_passages, items_digest
from orderlens.llm.language import fit_language_model, identify_language
from orderlens.llm.lexical_search import search_documents
from orderlens.llm.line_quality import judge_documents
from orderlens.llm.main_text import extract_main_text
from orderlens.llm.near_duplicates import group_near_duplicates
from orderlens.llm.nearest_vectors import nearest_vectors
from orderlens.llm.packing import pack_pieces, token_pieces
from orderlens.llm.text import fold
from orderlens.llm.token_files import read_token_files, write_token_files
from orderlens.llm.tokens import tokenizer_path
from orderlens.llm.toxicity import fit_toxicity_model, score_toxicity
from orderlens.llm.vector_codes import codebooks_digest, encode_vectors, with_label_error
from orderlens.llm.warc import read_warc, write_warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled documents outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs.where(fold("doc_id", 5) != 0), _table(spark, data_dir, "labels"))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True)).alias("held_out")
    return score_toxicity(docs, model, [F.col("doc_id"), held_out])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from those outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(fold("doc_id", 5) != 0))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(True)).alias("held_out")
    return identify_language(docs, model, [F.col("doc_id"), held_out])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(_table(spark, data_dir, "pages"), [F.col("page_id"), F.col("url")])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), [F.col("doc_id")]
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        items_digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and tell where each document stands in them."""
    files = write_token_files(
        _table(spark, data_dir, "documents"), new_table_path(spark, "token_files"),
        tokenizer_path("word_bpe_49k.json"), end_id=2,
    )
    return read_token_files(files)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of at most 2048 tokens."""
    pieces = token_pieces(
        _table(spark, data_dir, "documents"), [F.col("doc_id")], tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048
    )
    return pack_pieces(pieces, 2048).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages in WARC files and list the records read back from them."""
    files = write_warc(_table(spark, data_dir, "pages"), new_table_path(spark, "page_archive"))
    return read_warc(files, payloads=False).select(
        F.col("record_key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are long, varied and original enough to train on."""
    judged = judge_documents(_table(spark, data_dir, "documents"), [F.col("doc_id")])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return group_near_duplicates(_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a language model of six sevenths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(True))
    return score_texts(docs, docs.where(~held_out), [F.col("doc_id"), held_out.alias("held_out")])


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    found = search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with what the compression loses by vector and by label."""
    encoded, books = encode_vectors(_table(spark, data_dir, "embeddings"))
    return with_label_error(encoded).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest inner product."""
    found = nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
