"""Small made-up documents for the tests of the text operators, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def sample_rows(seed: int = 1) -> list[tuple]:
    """Texts of 1 to 900 words: originals, exact and near copies, a line that many share."""
    rng = random.Random(seed)
    shared = " ".join(words(rng, 15)) + ".\n"
    texts = []
    for i in range(60):
        own = words(rng, rng.choice([1, 4, 5, 12, 60, 63, 70, 250, 300, 900]))
        texts.append((shared if i % 3 == 0 else "") + " ".join(own))
        for edits in range(i % 4):  # each copy is edited further than the one before
            for _ in range(max(1, len(own) // 90)):
                own[rng.randrange(len(own))] = rng.choice(["new", "other"])
            texts.append(" ".join(own))
    texts += [texts[5], texts[5], texts[9].upper(), "", "  \n\t ", "é ü ß \U0001f600 " * 40, "same " * 400]
    rows = [(i * 3, text, "en", f"s{i % 4}", len(text)) for i, text in enumerate(texts)]
    return rows + [(9001, None, None, None, None), (None, texts[7], None, "s1", 1), (None, "alone " * 3, None, "s1", 1), rows[8], rows[8]]


def documents(spark, rows=None):
    return spark.createDataFrame(sample_rows() if rows is None else rows, SCHEMA).repartition(3)
