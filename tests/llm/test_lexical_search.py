import math
import random
import re
from collections import Counter

import pytest

from tests.llm.texts import documents, sample_rows, words
from tidemark.llm.lexical_search import search_documents

ITEMS = "item_id long, text string, doc_id long"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def brute_force(rows, items, top):
    bags = [(row[0], Counter(terms(row[1]))) for row in rows]
    n_docs, length = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    result = []
    for item_id, text, _ in items:
        scores = []
        for doc_id, bag in bags:
            m = 100 - 90 + (90 * bag.total() * n_docs) // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in set(terms(text))
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("block_chars", [1 << 20, 60])
def test_equals_brute_force(spark, block_chars):
    rng = random.Random(4)
    rows = sample_rows()
    rows += [(20000 - i, rows[7][1], "en", "copies", 1) for i in range(40)]
    rows += [(30001, "ÉTÉ été-Été x1 X1_x1 y", "fr", "s", 1), (30002, "long " * 300_000 + "needle", "en", "s", 1)]
    items = [(i, " ".join(rng.choice(rows)[1].split()[:9] if i % 2 else words(rng, 6)), i) for i in range(12) if rows[i][1]]
    items += [(90, None, 1), (91, " .,; ", 1), (92, "Needle!", 1), (93, "été X1", 1), (94, rows[7][1], 1), (94, "Same same", 1), (None, "new", 1)]
    items = [i for i in items if i[0] is not None]
    got = search_documents(documents(spark, rows), spark.createDataFrame(items, ITEMS), top=5, block_chars=block_chars)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, items, 5)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "word", 1)], ITEMS)
    assert search_documents(documents(spark, []), items).count() == 0
    assert search_documents(documents(spark), items.limit(0)).count() == 0
    assert search_documents(documents(spark, [(1, None, None, None, None), (2, " ", None, None, None)]), items).count() == 0
