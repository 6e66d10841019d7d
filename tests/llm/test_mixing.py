import re
from collections import defaultdict

from tidemark.llm.mixing import mix_sources, mixture_sizes

from texts import SCHEMA, documents, sample_rows


def shared_out(sizes, share=1.5, most=2):
    """Targets by repeated sharing: full sources leave, the rest is shared again."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    open_, target, left = set(sizes), {}, share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_sources_reach_their_targets(spark):
    rows = sample_rows(2) + [(50_000 + i, "one two three " * 5, "en", "s2", 1) for i in range(400)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    targets = shared_out(sizes)
    source = {r[0]: r[3] for r in rows}
    got = mixture_sizes(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - targets[s]) < 1e-6 * max(1, targets[s])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s]
    again = mixture_sizes(documents(spark, rows).repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    mixed = mix_sources(documents(spark, rows))
    assert mixed.columns == documents(spark).columns
    assert mixed.count() == sum(r.copies for r in got)


def test_empty_and_wordless_tables(spark):
    assert mixture_sizes(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mixture_sizes(documents(spark, [(1, "", "en", "a", 0), (2, None, None, None, None)])).collect()
    assert [(r.size, r.target, r.taken) for r in blank] == [(0, 0.0, 0)] * 2
