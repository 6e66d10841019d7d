import base64
import random
import re
import string
from collections import Counter

from tidemark.llm.compression_rules import judge_quality

from texts import SCHEMA, documents, sample_rows, words


def counts(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(own[i : i + 3]) for i in range(len(own) - 2))
    repeated = {i + k for i in range(len(own) - 2) for k in range(3) if windows[tuple(own[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_a_plain_version(spark):
    odd = ["a a a a", "a a a", "x # | y\n\nx # | y\n x # | y\n\t\n\t\n", "  é é é é", "a b c a b c d " * 30]
    rows = [(i, *r[1:]) for i, r in enumerate(sample_rows() + [(0, t, None, None, 0) for t in odd])]
    got = {r.doc_id: r for r in judge_quality(documents(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text)
        assert not (r.base_failed and r.kept)


def test_bands(spark):
    rng = random.Random(1)
    plain = " ".join(words(rng, 60) * 2 + words(rng, 500))
    pairs = words(rng, 2)
    noise = " ".join(base64.b85encode(rng.randbytes(40)).decode() for _ in range(200))
    repetitive = " ".join(rng.choice(pairs) + str(i % 7) for i in range(3000))
    rows = [(1, plain, "en", "s", 1), (2, noise, "en", "s", 1), (3, repetitive, "en", "s", 1)]
    assert {r.doc_id: r.kept for r in judge_quality(documents(spark, rows)).collect()} == {1: True, 2: False, 3: False}
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_encoded_data_and_random_words_of_every_length(spark):
    rng = random.Random(2)
    plain = " ".join(words(rng, 6000))
    made_up = " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(3, 10))) for _ in range(6000))
    encoded = base64.encodebytes(rng.randbytes(30_000)).decode()
    bad = [made_up[:n] for n in (450, 600, 900, 1400, 2000, 3000, 4096, 8192, 30_000)] + [encoded[:n] for n in (4000, 4096, 6000, 8192, 30_000)]
    bad += [plain[:12_288] + encoded[:8192], encoded[:4096] + plain[:4096]]
    good = [plain[:n] for n in (450, 600, 900, 1400, 2000, 3000, 4096, 8192, 30_000)] + [plain[:24_576] + encoded[:2000]]
    rows = [(i, text, "en", "s", 1) for i, text in enumerate(bad + good)]
    assert {r.doc_id for r in judge_quality(documents(spark, rows)).where("kept").collect()} == set(range(len(bad), len(rows)))
