"""From raw documents to packed training sequences, one table per stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import new_table_path
from orderlens.llm.decontamination import find_benchmark_passages
from orderlens.llm.line_quality import clean_documents
from orderlens.llm.near_duplicates import first_of_groups
from orderlens.llm.packing import pack_pieces, token_pieces
from orderlens.llm.tokens import tokenizer_path
from orderlens.llm.toxicity import fit_toxicity_model, score_toxicity

SEQUENCE_TOKENS = 2048


def _but_text(docs: DataFrame) -> list[Column]:
    """All columns but the text as one, so that none clashes with what a stage adds."""
    return [F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")]


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from those of ``_but_text`` and the text, which went along once as ``full_text``."""
    return found.select(*[F.col("full_text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or made of lines that many others share, and such lines from the rest."""
    return clean_documents(docs)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages, as the labelled ones among them show."""
    model = fit_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _restored(score_toxicity(docs, model, _but_text(docs), keep_text="full_text").where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark, _but_text(docs), keep_text="full_text")
    return _restored(found.where("n_hit = 0"), docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    pieces = token_pieces(docs, [F.col("doc_id")], tokenizer, end_id=0, capacity=SEQUENCE_TOKENS)
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads the table that the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
