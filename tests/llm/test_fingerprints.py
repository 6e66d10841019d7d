import hashlib

from tidemark.llm.fingerprints import BINS, fingerprints_with_edits

from texts import SCHEMA, documents, sample_rows


def similarity(a, b):
    sets = []
    for text in (a, b):
        own = text.lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_likeness_estimates_the_shared_shingles(spark):
    rows = [(i, *r[1:]) for i, r in enumerate(sample_rows())]
    got = {r.doc_id: r for r in fingerprints_with_edits(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    errors, by_text = [], {}
    for i, (doc_id, text, *_) in enumerate(rows):
        r, text, following = got[doc_id], text or "", rows[(i + 1) % len(rows)][1] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert len(r.fingerprint) == len(r.edited_fingerprint) == 2 * BINS
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        errors += [abs(r.near_edited - similarity(text, edited)), abs(r.near_next - similarity(text, following))]
    assert sum(errors) / len(errors) < 0.05 and sorted(errors)[int(0.95 * len(errors))] < 0.2


def test_repeated_and_empty_rows(spark):
    one = fingerprints_with_edits(documents(spark, [(1, "a b c d e f g h", None, None, 1)] * 2)).collect()
    assert len(one) == 2 and {r.near_next for r in one} == {1.0}
    spaced = [(i, text, None, None, 1) for i, text in enumerate(["a b c", "\n\ta b c\r\n", "\x0ba  b\fc "])]
    assert len({r.fingerprint for r in fingerprints_with_edits(documents(spark, spaced)).collect()}) == 1
    blank = fingerprints_with_edits(documents(spark, [(1, "", None, None, 1), (2, " \n", None, None, 1)])).collect()
    assert blank[0].fingerprint == blank[1].fingerprint
    odd = fingerprints_with_edits(documents(spark, [(None, None, None, None, 1), (4, "", None, None, 1)])).collect()
    assert [r.n_chars for r in odd] == [0, 0]
    assert fingerprints_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0
