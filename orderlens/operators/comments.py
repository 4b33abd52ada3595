"""Words and phrases of review comments, whatever their spelling of accents and case."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Accented letters as a plain letter and combining marks (Spark has no function for it)."""
    return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFD", t))


def comment_words(text: Column | str) -> Column:
    """The runs of letters in a text, without accents and in lower case; none for NULL."""
    plain = F.lower(F.regexp_replace(decomposed(text), r"\p{M}+", ""))
    return F.coalesce(F.regexp_extract_all(plain, F.lit(r"(\p{L}+)"), 1), F.array().cast("array<string>"))


def _with_pairs(words: str) -> Column:
    """The words and every two successive ones joined by a space."""
    after = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    before = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.concat(F.col(words), F.zip_with(before, after, lambda a, b: F.concat_ws(" ", a, b)))


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Words and two-word phrases with the share of their reviews that are dissatisfied (score below 4).

    ``lift`` compares this share with that of all counted reviews. Repeated
    rows of one review count once, and so does a term that a review repeats.
    Reviews without a score or a word are left out.
    """
    distinct = reviews.select("review_id", "review_score", "review_comment_title", "review_comment_message").distinct()
    worded = distinct.where("review_score is not null").select(
        (F.col("review_score") < 4).cast("int").alias("bad"),
        comment_words("review_comment_title").alias("title"), comment_words("review_comment_message").alias("message"),
    ).where((F.size("title") > 0) | (F.size("message") > 0))
    overall = worded.agg(F.avg("bad")).scalar()
    terms = worded.select("bad", F.explode(F.array_distinct(F.concat(_with_pairs("title"), _with_pairs("message")))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("bad").alias("share")).select(
        "term", "n_reviews", (100 * F.col("share")).alias("dissatisfied_pct"), F.try_divide("share", overall).alias("lift")
    )
