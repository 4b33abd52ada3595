"""Token files, packing, web archives, the language model and main texts: round trips and brute force."""

import base64
import gzip
import hashlib
import json
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.config import new_table_path
from orderlens.llm.context_mixing import score_texts
from orderlens.llm.main_text import extract_main_text, extract_text
from orderlens.llm.packing import best_fit_decreasing, fewest_bins, pack_pieces, token_pieces
from orderlens.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files
from orderlens.llm.tokens import text_encoder, tokenizer_path
from orderlens.llm.warc import read_warc, write_warc

# Made up to hold odd white space, marks and special tokens.
TEXTS = [
    "", " ", "\n", "a  b\n\n\nc \n d\t\t x", "  lead", "trail  ", "a\0b c", "x\x1cy !\x1c z", "a  b 　c", "é the é ́ a", "don't 's it'S",
    "<|endoftext|> x", "1234 56\r\n\r\n78 \x01 y\x01", "ΣΑΣ Straße İ", "word " * 3000, "x" * 5000,
]


def library_ids(name: str, end: int) -> list[np.ndarray]:
    library = Tokenizer.from_file(tokenizer_path(name))
    library.encode_special_tokens = True
    return [np.array([*library.encode(t, add_special_tokens=False).ids, end], "<u4") for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizers_library(name):
    encoder = text_encoder(tokenizer_path(name))
    for text, ids in zip(TEXTS, library_ids(name, 0), strict=True):
        assert encoder.encode(text.encode()) == ids[:-1].tobytes(), text[:50]


def test_ranks_of_every_length_survive():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], "<u4")
    for n in range(len(ranks) + 1):
        assert decode_ranks(*encode_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_files_round_trip(spark):
    rows = [(9 - i if i != 4 else None, t) for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    files = write_token_files(docs, new_table_path(spark, "token_files"), tokenizer_path("word_bpe_49k.json"), 2)
    got = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    ids = [*library_ids("word_bpe_49k.json", 2), np.array([2], "<u4")]
    expected = Counter((k, len(i), zlib.crc32(i)) for (k, _), i in zip(rows, ids, strict=True))
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == expected
    keys = [r["doc_id"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:], strict=False))
    empty = write_token_files(docs.limit(0), new_table_path(spark, "token_files"), tokenizer_path("word_bpe_49k.json"), 2)
    assert read_token_files(empty).count() == 0


def test_packing_places_every_piece_once(spark):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None] * 3)), "doc_id long, text string")
    rows = pack_pieces(token_pieces(docs, [F.col("doc_id")], tokenizer_path("byte_bpe_50k.json"), 0, 64), 64).collect()
    ids = [*library_ids("byte_bpe_50k.json", 0), np.array([0], "<u4")] * 3
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        assert all(p["length"] == 64 for p in pieces[1:]) and sum(p["length"] for p in pieces) == len(ids[doc])
        assert all(ids[doc][p["start"] : p["start"] + p["length"]].tobytes() == p["ids"] for p in pieces)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_doc) == len(ids) and len(sequences) <= math.ceil(sum(map(len, ids)) / 64) + 1


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(4)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        assert math.ceil(lengths.sum() / 100) <= fewest_bins(lengths, 100) <= best_fit_decreasing(lengths, 100)[2]
    assert fewest_bins(np.full(10, 51), 100) == 10  # volume alone says 6


def test_archive_round_trip_in_ranges_of_any_size(spark):
    long = "payload é " * 200
    pages = [(i, f"http://a/{i}", long if i % 3 == 0 else f"page {i} " * (i * 20)) for i in range(20)]
    pages += [(20, None, None), (21, "http://b/\r\nX: y", ""), (None, "http://c", "no key"), (5, "again", pages[5][2])]
    pages += [(30, "u", "\x1f\x8b\x08 inside" * 200)]
    files = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), new_table_path(spark, "archive"))
    largest = max(k for k, _, t in pages if t == long)
    expected = Counter()
    for k, _, t in pages:
        data, again = (t or "").encode(), t == long and k != largest
        expected[k, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", largest if again else None] += 1
    for split in (1 << 25, 301):
        got = read_warc(files, split_bytes=split).collect()
        assert Counter((r["record_key"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got) == expected


def test_language_model_scores(spark):
    texts = ["the cat sat on the mat"] * 30 + ["a dog ran to the cat"] * 20
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    asked = ["the cat ran", "qzx jjkv wwq", "the cats", "", None, "The CAT ran"]
    got = {r["i"]: r for r in score_texts(spark.createDataFrame(list(enumerate(asked)), "i long, text string"), training, [F.col("i")]).collect()}
    counts = Counter(w for t in texts for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(asked):
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), n)
        assert abs(got[i]["base_score"] - base) < 1e-9
    assert got[0]["score"] == got[5]["score"] > got[2]["score"] > got[1]["score"]
    nothing = score_texts(spark.createDataFrame([(1, "a b")], "i long, text string"), training.limit(0), [F.col("i")]).first()
    assert nothing["n_known"] == 0 and nothing["score"] < 0


def test_main_text(spark):
    article = "The cat and the dog are in the house of the king, and it is a very long way to the town."
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="with-sidebar">
      <div class="menu"><a href="/">Home</a></div><div id="content"><p>{article}</p><p>Short &amp;\n sweet<br>end.</p></div>
      <div class="cookie-notice">We use cookies on this site to be of use to you and to all of the others here.</div>
      <section id="comments"><p>I like this and the other one that you have in the text of the page today.</p></section><footer>&copy; x</footer>"""
    assert extract_text(page) == f"{article}\n\nShort & sweet end."
    assert extract_text("<article><h1>Ti</h1><p>Ok.</article><p>x") == "Ti\n\nOk."
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<nav>x</nav>"), (4, page)], "page_id long, html string")
    got = {r["page_id"]: r for r in extract_main_text(pages, [F.col("page_id")]).collect()}
    assert [got[i]["n_chars"] for i in (1, 2, 3)] == [0, 0, 0] and got[4]["n_chars"] == len(got[4]["text"])


def test_archives_of_other_tools_can_be_read(spark, tmp_path):
    # made up in the way that crawlers write their archives
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>hello</p>"
    digest = base64.b32encode(hashlib.sha1(b"<p>hello</p>").digest()).decode()

    def member(kind: str, number: int, block: bytes, *fields: str) -> bytes:
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:0000-{number}>", *fields, f"Content-Length: {len(block)}"]
        return gzip.compress(("WARC/1.0\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    data = member("warcinfo", 1, b"software: made up") + member("response", 2, body, http, "WARC-Target-URI: http://a/b c")
    data += member("revisit", 3, body[:40], http, f"WARC-Payload-Digest: sha1:{digest}", "WARC-Refers-To: <urn:uuid:0000-2>")
    path = tmp_path / "crawl.warc.gz"
    path.write_bytes(data)
    files = spark.createDataFrame([(f"file:{path}", len(data), 3)], "path string, n_bytes long, n_records long")
    got = {r["record_type"]: r for r in read_warc(files).collect()}
    assert got["response"]["payload"] == b"<p>hello</p>" and got["response"]["url"] == "http://a/b c"
    assert got["revisit"]["payload_digest"] == got["response"]["payload_digest"] and got["revisit"]["payload_bytes"] is None
    assert got["warcinfo"]["record_id"] == "<urn:uuid:0000-1>" and all(r["record_key"] is None for r in got.values())


def test_unknown_tokenizer_settings_are_refused(tmp_path):
    spec = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "other.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    with pytest.raises(ValueError, match="settings"):
        text_encoder(str(path))


def test_all_pipeline_stages_run_with_and_without_rows(spark, tmp_path):
    # made-up documents; number 1 is short, 2 is toxic, 3 is a near copy of 4 and 5 repeats a benchmark item
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(120)) for _ in range(700)]
    texts = {i: f"{t} vile rotten scum" if i % 5 == 2 else t for i, t in enumerate(prose)}
    item = " ".join(prose[699].split()[:15])
    texts |= {1: "short", 3: prose[4] + " end", 5: f"{prose[5]} {item} {prose[6][:50]}"}
    del texts[699]
    rows = [(i, t, "en", "h", len(t)) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for folder, kept in (("full", rows), ("empty", [])):
        spark.createDataFrame(kept, schema).write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        spark.createDataFrame([(i, int(i % 5 == 2)) for i, *_ in kept], "doc_id long, toxic int").write.parquet(f"{tmp_path}/{folder}/labels.parquet")
        spark.createDataFrame([(1, item)] if kept else [], "item_id long, text string").write.parquet(f"{tmp_path}/{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {r["doc_id"] for r in packed} == {i for i in texts if i % 5 != 2 and i not in (1, 4, 5)}
    assert all(len(r["ids"]) == 4 * r["length"] for r in packed)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
