import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import ngram_join as ngram
from tidemark.llm.ngram_join import ngram_join, one_of_each_group

from texts import SCHEMA, documents, sample_rows


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_brute_force(rows):
    sets = [shingles(r[1]) for r in rows]
    group, links = list(range(len(rows))), Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, r in zip(group, rows):
        if r[0] is not None:
            least[g] = min(r[0], least.get(g, r[0]))
    return [(r[0], len(s), least.get(g), links[i]) for i, (r, s, g) in enumerate(zip(rows, sets, group))], group


def test_components_equal_a_comparison_of_all_pairs(spark):
    rows = sample_rows()
    want, _ = by_brute_force(rows)
    got = [tuple(r) for r in ngram_join(documents(spark).withColumn("set_key", F.lit("x"))).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(n for *_, n in want) > 50


def test_one_row_of_each_group_stays(spark):
    rows = sample_rows()
    _, group = by_brute_force(rows)
    blank = sum(not shingles(r[1]) for r in rows)
    kept = one_of_each_group(documents(spark).withColumn("row_key", F.lit("x")))
    groups = {g for g, r in zip(group, rows) if shingles(r[1])}
    assert kept.count() == len(groups) + blank
    assert kept.columns == [*documents(spark).columns, "row_key"]
    assert {r.row_key for r in kept.select("row_key").distinct().collect()} == {"x"}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_join(empty).count() == 0
    assert one_of_each_group(empty).count() == 0


def test_large_groups_are_moved_once(spark, monkeypatch):
    """Thousands of near copies: rows reach one task each, and every link is counted."""
    moved = []
    real = ngram.saved

    def saved(df, name):
        result = real(df, name)
        if name == "candidates":
            moved.append(result.agg(F.count("*"), F.sum("blocks")).first())
        return result

    monkeypatch.setattr(ngram, "saved", saved)
    # Made up for the test: one text of 60 words, each row with a last word of its own.
    common = " ".join(f"w{i}" for i in range(60))
    rows = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat(F.lit(common + " end"), "id").alias("text"))
    result = ngram_join(rows).groupBy("component_id", "n_shingles", "n_links").count().collect()
    assert [tuple(r) for r in result] == [(0, 57, 1499, 1500)]
    assert [tuple(r) for r in moved] == [(1500, 1500)]


def test_blocks_and_tiles_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(ngram, "BLOCK_SHINGLES", 300)
    whole = sorted(by_brute_force(sample_rows())[0], key=str)
    assert sorted((tuple(r) for r in ngram_join(documents(spark)).collect()), key=str) == whole


def test_tiles_of_two_blocks_equal_all_pairs(monkeypatch):
    monkeypatch.setattr(ngram, "TILE_ROWS", 7)
    random = np.random.default_rng(5)
    base = np.arange(100)
    sets = [np.unique(np.where(random.random(100) < 0.07, random.integers(100, 400, 100), base)) for _ in range(40)]
    for blocks in (1, 2):
        block = np.arange(40) % blocks
        rows = pa.table({
            "set_key": pa.array(range(40), pa.int64()), "copies": pa.array([1 + i % 3 for i in range(40)], pa.int64()),
            "low": pa.array([0] * 40), "high": pa.array([blocks - 1] * 40), "block": pa.array(block, pa.int32()), "shingles": pa.array([s.tolist() for s in sets], pa.list_(pa.int64())),
        })
        links = {i: [j for j in range(40) if j != i and (blocks == 1 or block[i] != block[j])
                     and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))] for i in range(40)}
        got = ngram._block_product(rows).to_pylist()
        assert {r["set_key"]: r["n_links"] for r in got} == {i: sum(1 + j % 3 for j in js) for i, js in links.items() if js}
        hub = {r["set_key"]: r["hub"] for r in got}
        assert all(hub[i] == hub[j] for i, js in links.items() for j in js)
        assert 0 < sum(map(len, links.values())) < 40 * 39


def test_column_blocks_are_not_stored(spark, monkeypatch):
    kept, saved = [], ngram.saved
    monkeypatch.setattr(ngram, "saved", lambda df, name: kept.append(df.schema.simpleString()) or saved(df, name))
    ngram_join(documents(spark))
    assert kept and not any("array" in columns for columns in kept)
