"""Quality rules: repetition inside a document and lines that many documents of a host share.

Everything here is DataFrame expressions, so the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import BROADCAST_MAX_ROWS, bounded_broadcast, new_table_path

MIN_WORDS = 50
# A line in more distinct texts of one host than this is taken out of them.
MAX_TEXTS = 20
# A document that keeps less than this share of its characters is rejected.
MIN_LEFT = 0.25
_SALTS = 16


def _before(array: Column, i: Column) -> Column:
    return F.when(i > 0, F.get(array, i - 1))


def with_repetition(docs: DataFrame, text: str) -> DataFrame:
    """Add word, symbol and repetition counts of the column ``text`` (null: none).

    ``n_words`` counts runs of characters other than ASCII white space,
    ``word_chars`` their characters, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that occur at
    least twice in the text.
    """
    string = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(string, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\r\f\x0b"))) > 0)
    # A column of its own for each array that others read often; they would else compute it anew.
    counted = docs.withColumns({"_words": F.regexp_extract_all(string, F.lit(r"[^ \t-\r]+"), F.lit(0)), "_lines": lines})
    words = F.col("_words")
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    counted = counted.withColumn("_windows", F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))))
    numbered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_sorted", F.when(repeats, numbered))
    by_hash = F.col("_sorted")
    repeated = F.filter(by_hash, lambda x, k: (
        F.coalesce(_before(by_hash, k)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(by_hash, k + 1)["h"] == x["h"], F.lit(False))
    ))
    counted = counted.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    at = F.col("_repeated")
    # A window adds three words, less those that the repeated window before it has added.
    added = F.transform(at, lambda p, k: F.least(F.lit(3), p - F.coalesce(_before(at, k), F.lit(-3))))
    return counted.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(string) - F.length(F.regexp_replace(string, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(added, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_sorted", "_repeated")


def _normal(line: Column) -> Column:
    """A line trimmed and in lower case, each number as one 0."""
    return F.btrim(F.regexp_replace(F.lower(line), "[0-9]+", "0"), F.lit(" \t\r\f\x0b"))


def _measured(line: Column) -> Column:
    """A line's normal form, and the characters that it takes as it stands, with its line break."""
    return F.struct(_normal(line).alias("line"), (F.length(line) + 1).alias("n"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_lines(docs: DataFrame, host: str, text: str, max_texts: int = MAX_TEXTS) -> DataFrame:
    """For each text with lines that too many texts of its host share: ``removed``, the hashes of those
    lines, and ``left``, the share of the text's characters that stays without every occurrence of them.

    ``_text_key`` names the text (see ``text_key``). A line counts once in each
    distinct text, so exact copies of a document don't make its lines frequent.
    """
    rows = docs.select(text_key(F.col(host), F.col(text)).alias("_text_key"), F.col(host).alias("h"), F.filter(F.transform(F.split(text, "\n"), _measured), lambda x: x["line"] != "").alias("measured"), F.length(text).alias("size"))
    rows = rows.withColumn("lines", F.col("measured")["line"])
    often = (
        rows.select(F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64("h", line)))).alias("line"))
        .groupBy("line").count().where(F.col("count") > max_texts).select("line")
    )
    often = bounded_broadcast(_stored(often, "frequent_lines"))
    described = F.transform("measured", lambda x, i: F.struct(
        F.xxhash64("h", x["line"]).alias("line"), F.struct(i.alias("i"), x["n"].alias("n")).alias("place")
    ))
    found = rows.select("_text_key", "size", F.explode(described).alias("x")).select("_text_key", "size", "x.*").join(often, "line")
    # One row for a line of a text, however many copies of the text there are.
    once = found.groupBy("_text_key", "line").agg(F.collect_set("place").alias("places"), F.max("size").alias("size"))
    length = F.aggregate("places", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    once = once.withColumn("n", length).drop("places")
    once = _stored(once, "lines_of_texts")
    shared = once.groupBy("line").count().where(F.col("count") > max_texts).select("line")
    return once.join(bounded_broadcast(shared), "line").groupBy("_text_key").agg(
        F.collect_set("line").alias("removed"), F.greatest(F.lit(0.0), 1 - F.sum("n") / F.max("size")).alias("left")
    )


def text_key(host: Column, text: Column) -> Column:
    """A 128-bit key of a host's text: equal for equal rows only."""
    return F.struct(F.xxhash64(host, text).alias("a"), F.xxhash64(text, F.length(text), host).alias("b"))


def _left_join(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join rows with a table of distinct texts. Copies of one text may be a large share of all rows,
    so unless the texts fit a broadcast, each is dealt to several partitions."""
    if texts.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        return rows.join(F.broadcast(texts), "_text_key", "left")
    spread = texts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salt = F.pmod(F.monotonically_increasing_id(), F.lit(_SALTS)).cast("int")
    return rows.withColumn("_salt", salt).join(spread, ["_text_key", "_salt"], "left").drop("_salt")


def judge_documents(
    docs: DataFrame, keep: list[Column], host: str = "source", text: str = "text", min_words: int = MIN_WORDS,
    max_texts: int = MAX_TEXTS, min_left: float = MIN_LEFT, lines: DataFrame | None = None,
) -> DataFrame:
    """The columns ``keep`` with every document's counts and verdict.

    ``base_failed`` marks documents with fewer than ``min_words`` words or
    with more than half of them in repeated three-word windows. ``kept`` is
    false for those, and for documents that keep less than ``min_left`` of
    their characters without the lines that more than ``max_texts`` texts of
    their host share. Null and empty texts fail; rows without a host form one
    host; equal rows get equal verdicts. ``lines`` is the result of
    ``shared_lines`` if it is known already.
    """
    named = docs.select(*keep, F.col(host).alias("_host"), F.col(text).alias("_text"))
    counted = with_repetition(named, "_text").withColumn("_text_key", text_key(F.col("_host"), F.col("_text"))).drop("_text", "_host")
    lines = shared_lines(docs, host, text, max_texts) if lines is None else lines
    depleted = _stored(lines.where(F.col("left") < min_left).select("_text_key", F.lit(True).alias("_depleted")), "depleted_texts")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = _left_join(counted, depleted).withColumn("base_failed", failed)
    # One expression over both sides of the join: a filter on it then stays above the counts
    # instead of repeating how they are computed.
    kept = F.when(F.col("_depleted").isNull(), ~failed).otherwise(F.lit(False))
    return judged.withColumn("kept", kept).drop("_text_key", "_depleted")


def clean_documents(docs: DataFrame, host: str = "source", text: str = "text", size: str = "n_chars") -> DataFrame:
    """The documents that ``judge_documents`` keeps, without the lines that many texts of their host share.

    The column ``size``, if there is one, becomes the length of the remaining text.
    """
    lines = _stored(shared_lines(docs, host, text), "shared_lines")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")  # as one, so that no name clashes
    kept = judge_documents(docs, [row], host, text, lines=lines).where("kept").select("row.*")
    clean = F.col("clean_text")
    new = {text: clean, size: F.length(clean)}
    return remove_shared_lines(kept, [row], host, text, lines=lines).select(
        *[new.get(f.name, F.col(f"row.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema]
    )


def remove_shared_lines(
    docs: DataFrame, keep: list[Column], host: str = "source", text: str = "text", max_texts: int = MAX_TEXTS,
    lines: DataFrame | None = None,
) -> DataFrame:
    """The columns ``keep`` with ``clean_text``: the text without the lines that many texts of its host share.

    ``lines`` is the result of ``shared_lines`` if it is known already.
    """
    named = docs.select(*keep, F.col(host).alias("_host"), F.col(text).alias("_text"))
    lines = _stored(shared_lines(docs, host, text, max_texts), "shared_lines") if lines is None else lines
    keyed = named.withColumn("_text_key", text_key(F.col("_host"), F.col("_text")))
    joined = _left_join(keyed, lines.select("_text_key", "removed"))
    # The lines as they stand, beside the hashes of their normal forms.
    stands = F.transform(F.split("_text", "\n"), lambda line: F.struct(line.alias("line"), F.xxhash64("_host", _normal(line)).alias("key")))
    left = F.filter(stands, lambda x: ~F.array_contains("removed", x["key"]))
    clean = F.when(F.col("removed").isNull(), F.col("_text")).otherwise(F.array_join(F.transform(left, lambda x: x["line"]), "\n"))
    return joined.withColumn("clean_text", clean).drop("_host", "_text", "_text_key", "removed")
