"""The language model against plain loops: codes, contexts, counts, mixing and a text's own words."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.bit_mixing import KNOWN, PLACES, Mixer
from orderlens.llm.context_mixing import OWN_HALF, OWN_SHARES, count_words, fit_model, own_words, score_texts
from orderlens.llm.word_codes import VERY_FREQUENT, WORD_CONTEXTS, WORD_SLOT_BITS, WordCodes

TEXTS = ["the cat sat on the mat", "a dog ran to the cat", "the dog sat", "on a mat the cat ran to a dog and the dog sat", ""] * 8


def test_codes_are_prefix_free_and_short_for_frequent_words():
    counts = [1000, 400, 400, 90, 7, 3, 3, 3, 1]
    codes = WordCodes([b"w%d" % i for i in range(9)], counts, others=50)
    texts = [format(int(c), f"0{n}b") for c, n in zip(codes.codes, codes.lengths, strict=True)]
    assert not any(a != b and b.startswith(a) for a in texts for b in texts) and len(set(texts)) == 11
    total = sum(counts) + 51
    assert all(codes.lengths[codes.ids[b"w%d" % i]] == math.ceil(math.log2(total / n)) for i, n in enumerate(counts))


def test_word_probabilities_as_a_plain_loop_mixes_them():
    texts = [[*t.encode().split(), b""] for t in TEXTS]
    counts = Counter(w for t in texts for w in t if w != b"mat")  # one word has no code of its own
    codes = WordCodes(list(counts), list(counts.values()), others=16)
    ids = codes.of([w for t in texts for w in t])
    mixer = Mixer.untrained(WORD_CONTEXTS, WORD_SLOT_BITS)
    for _, stream in codes.streams(ids):
        mixer.learn(stream, 0.1)

    def bits_of(text: list[bytes]):
        first = second = previous = b""
        for at, word in enumerate(text):
            i = codes.ids.get(word, codes.other)
            code = format(int(codes.codes[i]), f"0{codes.lengths[i]}b")
            for k, bit in enumerate(code):
                yield at, [(n, c, code[:k]) for n, c in enumerate([None, first, (first, second), previous])], int(bit), min(k // 2, PLACES - 1)
            if i != codes.other and i < VERY_FREQUENT:
                first, second = word, first
            previous = word if i != codes.other else None

    seen = defaultdict(lambda: [0, 0])
    for text in texts:
        for _, contexts, bit, _ in bits_of(text):
            for c in contexts:
                seen[c][bit] += 1
    asked = [b"the", b"dog", b"ran", b"mat", b"cat", b"the", b"the", b""]
    predictor, expected = mixer.predictor(), [0.0] * len(asked)
    for at, contexts, bit, place in bits_of(asked):
        known = [sum(sum(seen[c]) > n for n in KNOWN) for c in contexts[-2:]]
        gate = (place * 4 + known[0]) * 4 + known[1]
        total = sum(w * math.log((seen[c][1] + 0.05) / (seen[c][0] + 0.05)) for w, c in zip(mixer.weights[gate], contexts, strict=True))
        total = max(-15, min(15, total))
        level = int(max(0, min(32, total * 2 + 16.5)))
        trust = predictor.trust[gate, level]
        one = (1 - trust) / (1 + math.exp(-total)) + trust * predictor.ones[gate, level]
        expected[at] += math.log(min(max(one if bit else 1 - one, 1e-7), 1 - 1e-7))
    ((n, stream),) = codes.streams(codes.of(asked))
    assert np.allclose(predictor.log_probability(stream, n), expected, atol=1e-3)


def test_mixers_that_learned_apart_add_up():
    codes = WordCodes([b"a", b"b", b""], [5, 4, 3], others=2)
    texts = [codes.of([b"a", b"b", b"a", b""]), codes.of([b"b", b"c", b""])]
    parts = []
    for ids in (texts[0], texts[1], np.concatenate(texts)):
        mixer = Mixer.untrained(WORD_CONTEXTS, WORD_SLOT_BITS)
        for _, stream in codes.streams(ids):
            mixer.learn(stream, 0.1)
        parts.append(mixer)
    sums = {}
    for mixer in parts[:2]:
        for i, data in mixer.parts():
            sums[i] = sums.get(i, 0) + np.frombuffer(data, "f8" if i < 0 else "f4")
    both = Mixer.untrained(WORD_CONTEXTS, WORD_SLOT_BITS).fill((i, numbers.tobytes()) for i, numbers in sums.items())
    assert np.array_equal(both.counts, parts[2].counts) and both.seen == parts[2].seen
    assert np.allclose(both.weights * both.seen, sum(m.weights * m.seen for m in parts[:2]))


def test_own_words_as_a_plain_sum_says():
    words = [b"cat", b"dog", b"cat", b"cat", b"qzx", b"dog", b"qzx", b""] * 5
    p = np.where(np.array(words) == b"qzx", 1e-9, 0.01)
    left, own = own_words(words, p)
    weights = dict.fromkeys(OWN_SHARES, 1.0)
    for i, word in enumerate(words):
        again, grown = words[:i].count(word) / (i + OWN_HALF), i / (i + OWN_HALF)
        share = sum(s * w for s, w in weights.items()) / sum(weights.values())
        assert math.isclose(left[i] * (p[i] + own[i]), (1 - share * grown) * p[i] + share * again, rel_tol=1e-9)
        weights = {s: w * ((1 - s * grown) * p[i] + s * again) for s, w in weights.items()}


def test_context_and_repeats_raise_a_score(spark):
    # Made up: two languages of two words each, so that a word tells which ones follow.
    training = spark.createDataFrame([("aa bb " * 20,), ("cc dd " * 20,)] * 30, "text string")
    asked = ["aa bb aa bb", "aa dd aa dd", "zzq", "zzq " * 50, "x" * 5000, None]
    docs = spark.createDataFrame(list(enumerate(asked)), "id long, text string")
    same, mixed, once, often, long, empty = [r["score"] for r in score_texts(docs, training, [F.col("id")]).orderBy("id").collect()]
    assert same > mixed + 1 and often > 25 * once and math.isfinite(long) and long < once < empty < 0
    words = count_words(training)
    model = fit_model(training, words, words.agg(F.sum("n")).first()[0])
    nexts = [[b"aa", w, b""] for w in (b"aa", b"bb", b"cc", b"dd", b"", b"other")]
    shares = [np.exp(model.log_probability(t, model.codes.of(t)))[1] for t in nexts]
    assert shares[1] > 0.8 and sum(shares) < 1.001
