"""Quality rules, toxicity and language on small made-up texts, invented for these tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import keep_good_documents
from orderlens.llm.language import fit_language_model, identify_language
from orderlens.llm.line_quality import judge_documents, remove_shared_lines, shared_lines
from orderlens.llm.main_text import extract_text
from orderlens.llm.toxicity import fit_toxicity_model, score_toxicity, top_segments

DOC = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int, words: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(words, k=4)) for _ in range(n))


def brute_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    lines = [line for line in text.split("\n") if line.strip(" \t")]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_a_plain_count(spark):
    texts = [None, "", " \n ", "a", "a b c a b c a b", "x x x x x", "#é $ b\n#é $ b\n\n\tz", prose(1, 300, "ab"), "a b c\nd " * 9]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], DOC)
    got = {r["doc_id"]: r for r in judge_documents(docs, [F.col("doc_id")]).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == brute_counts(text), text


def test_shared_lines_deplete_documents_but_copies_do_not(spark):
    menu = "\n".join(prose(1000 + i, 12) for i in range(6))
    rows = [(i, f"{prose(i, 4)}\n{menu if i % 2 else chr(10).join(reversed(menu.split(chr(10))))}\n{prose(500 + i, 4)}", "en", "h") for i in range(8)]
    # The menu's lines stand in another order in each text, so what is around them differs.
    rng = random.Random(5)
    for i in range(8, 40):
        lines = menu.split("\n")
        rng.shuffle(lines)
        rows.append((i, "\n".join([prose(i, 4), *lines, prose(500 + i, 4)]), "en", "h"))
    rows += [(100 + i, "\n".join(prose(70 + j, 20) for j in range(5)), "en", "h") for i in range(40)]  # exact copies
    rows += [(200, "\n".join([prose(200 + j, 30) for j in range(5)] + [menu.split("\n")[0]]), "en", "h")]
    docs = spark.createDataFrame(rows, DOC)
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(docs, [F.col("doc_id")]).collect()}
    assert not any(kept[i] for i in range(8, 40))
    assert all(kept[i] for i in range(100, 140)) and kept[200]
    clean = {r["doc_id"]: r["clean_text"] for r in remove_shared_lines(docs, [F.col("doc_id")]).collect()}
    assert clean[200] == "\n".join(prose(200 + j, 30) for j in range(5))
    assert clean[100] == rows[40][1]


def test_kept_documents_go_on_without_shared_lines(spark):
    own = [prose(i, 60) for i in range(30)]
    rows = [(i, f"Share this page\n{t}\nshare this page ", "en", "h", 0) for i, t in enumerate(own)] + [(99, "too short", "en", "h", 9)]
    docs = spark.createDataFrame(rows, DOC + ", n_chars long")
    got = keep_good_documents(spark, docs, "")
    assert got.schema == docs.schema
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in got.collect()} == {i: (t, len(t)) for i, t in enumerate(own)}


def test_every_occurrence_of_a_shared_line_counts_as_it_stands(spark):
    own = [prose(i, 12) + "\n" + prose(900 + i, 12) for i in range(30)]
    line = "call 5550123456789 or 5550987654321 now"  # invented numbers
    texts = ["\n".join([line, a.split("\n")[0], *[line] * 8, a.split("\n")[1], line]) for a in own]
    docs = spark.createDataFrame([(i, t, "en", "h") for i, t in enumerate([*texts, texts[0]])], DOC)
    left = [r["left"] for r in shared_lines(docs, "source", "text").collect()]
    assert len(left) == 30
    assert all(abs(x - len(own[0]) / len(texts[0])) < 1e-9 for x in left)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOC)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert judge_documents(docs, [F.col("doc_id")]).count() == 0
    assert score_toxicity(docs, fit_toxicity_model(docs, labels), [F.col("doc_id")]).count() == 0
    assert identify_language(docs, fit_language_model(docs), [F.col("doc_id")]).count() == 0


def brute_segments(scores: list[float]) -> set[tuple[int, int]]:
    """Recursive definition: the best segment, then the same left and right of it."""
    def best(lo: int, hi: int) -> set[tuple[int, int]]:
        options = [(sum(scores[a : b + 1]), -(b - a), a, b) for a in range(lo, hi) for b in range(a, hi)]
        if not options or max(options)[0] <= 0:
            return set()
        _, _, a, b = max(options)
        return {(a, b)} | best(lo, a) | best(b + 1, hi)
    return best(0, len(scores))


def test_top_segments_equal_the_definition():
    rng = random.Random(3)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, rng.uniform(0.1, 4)]) for _ in range(rng.randint(0, 14))]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        assert {(a, b) for a, b, _ in top_segments(hits, -1.0)} == brute_segments(scores)


def test_toxic_words_are_learned_and_located(spark):
    rows = [(i, prose(i, 80) + (" vile" + "abcdefgh"[i // 5 % 8] + " rotten " if i % 5 == 0 else " ") + prose(900 + i, 40), "en", "s") for i in range(600)]
    rows += [(600, None, "en", "s"), (601, "", "en", "s"), (602, "rotten vileq", "en", "s"), (603, prose(7, 9), "en", "s"), (None, "rotten vile", None, None)]
    docs = spark.createDataFrame(rows, DOC).withColumn("score", F.lit("a column of that name"))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)] + [(3, 1), (4, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    got = {r["row"]["doc_id"]: r for r in score_toxicity(docs, model, [F.struct(*docs.columns).alias("row")]).collect()}
    assert all(got[i]["predicted"] == (i % 5 == 0) for i in range(500, 600))
    assert [got[i]["predicted"] for i in (600, 601, 602, 603, None)] == [0, 0, 1, 0, 1]
    assert got[505]["passages"][0]["first_word"] == 80 and got[505]["passages"][0]["last_word"] == 81


def test_language_by_words_and_by_parts_of_unseen_words(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    rows = [(i, prose(i, 60, letters[lang]), lang, "s") for i, lang in enumerate(["aa", "bb"] * 40)]
    model = fit_language_model(spark.createDataFrame([*rows, (900, None, "aa", "s"), (901, "text", None, "s")], DOC))
    asked = [(1, "abcdeabcde edcba", None, None), (2, "ZYXWV!", None, None), (3, None, None, None), (4, "12 %", None, None), (5, "", None, None)]
    got = identify_language(spark.createDataFrame(asked, DOC), model, [F.col("doc_id")]).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r["score"] <= 1 for r in got)


def test_repeated_toxic_passages_are_all_found(spark):
    rows = [(i, prose(i, 80) + (" vile rotten scum " if i % 5 == 0 else " ") + prose(900 + i, 40), "en", "s") for i in range(600)]
    docs = spark.createDataFrame(rows, DOC)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    long_text = " ".join(prose(5000 + i, 1000) + " vile rotten scum" for i in range(4))
    found = score_toxicity(spark.createDataFrame([(1, long_text, "en", "s")], DOC), model, [F.col("doc_id")], keep_text="text").first()
    assert [p["first_word"] for p in found["passages"]] == [1000, 2003, 3006, 4009] and found["text"] == long_text


def test_verdicts_equal_a_plain_count_of_lines(spark):
    menu = "\n".join(prose(1000 + i, 12) for i in range(6))
    texts = [f"{menu}\n{prose(i, 8)}" for i in range(300)]  # the menu stands alike in all
    texts += [f"{prose(2000 + i, 60)}\n{menu.split(chr(10))[0]}" for i in range(20)] + [prose(3000, 70)] * 50 + ["short"]
    docs = spark.createDataFrame([(i, t, "en", "h" if i % 2 else "g") for i, t in enumerate(texts)], DOC)
    distinct = {(r["source"], r["text"]) for r in docs.collect()}
    held = Counter((host, line) for host, text in distinct for line in set(text.split("\n")))
    for r in judge_documents(docs, [F.col("doc_id"), F.col("source"), F.col("text")]).collect():
        gone = sum(len(line) + 1 for line in r["text"].split("\n") if held[r["source"], line] > 20)
        assert r["kept"] == (len(r["text"].split()) >= 50 and 1 - gone / len(r["text"]) >= 0.25), r["doc_id"]


def test_articles_survive_odd_markup_names_and_languages():
    english = "<p>" + "The old harbour was rebuilt by the people of the town, and it is now a place for boats and for trade. " * 2 + "</p>"
    italian = "<p>Il vecchio porto della città è stato ricostruito dagli abitanti e oggi ospita barche, mercati e molte feste popolari.</p>"
    russian = "<p>Старый порт города был восстановлен жителями, и сегодня здесь стоят лодки, работают рынки и проходят праздники.</p>"
    around = '<nav><a href="/">Home</a></nav>{}<footer>All rights reserved, and so on, for the readers of the site and for all of us here.</footer>'
    for article, page in (
        (english, f'<article><svg class="i"/>{english}</article>'),
        (english, f'<div class="content has-sidebar">{english}</div>'),
        (english, f'<div class="post share-enabled">{english}</div>'),
        (english, f'<div id="widget-7">{english}</div>'),
        (italian, f"<div>{italian}</div>"),
        (russian, f"<div>{russian}</div>"),
        (english, f'<article>{english}</article><div class="comments">{italian}</div>'),
    ):
        assert extract_text(around.format(page)) == article[3:-4].strip()
    tags = "<ul><li><a href=1>harbours</a></li><li><a href=2>towns</a></li></ul>"
    assert extract_text(f"<article>{english}{tags}<p>It opens in May.</p></article>").endswith("\n\nIt opens in May.")
