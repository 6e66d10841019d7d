"""Packs tokenized documents into sequences of fixed length by a grouping genetic algorithm.

A solution is a set of sequences (groups of pieces). Crossover copies whole well-filled
sequences of one parent into the other, removes the sequences there that hold any of the
same pieces, and puts the pieces this displaces where they fit best. Pieces are dealt into
shards of bounded size. For each shard several islands evolve populations of their own on
different tasks; the best solutions then migrate to one last island, which crosses them.
What remains in poorly filled sequences is dealt into shards again and packed once more.
"""

from __future__ import annotations

import os
import random
import zlib
from array import array
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.tables import saved
from tidemark.llm.words import split_words, text_slices

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARD_PIECES = 4096
ISLANDS = 2
POPULATION = 4
GENERATIONS = 12
WELL_FILLED = 0.999
REMEMBERED_WORDS = 500_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Encoder:
    """Token ids of texts, word by word; ids of words seen before are remembered.

    The tokenizer drops white space and never joins characters across it, so the ids of a
    text are those of its words in order.
    """

    current: tuple[str, _Encoder] | None = None

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> _Encoder:
        if cls.current is None or cls.current[0] != definition:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cls.current = (definition, cls(definition))
        return cls.current[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin."""
        # The tokenizer ignores case and parts letters from full stops and commas; doing so
        # first leaves fewer distinct words. Texts that may spell a special token stay, and so do
        # those with combining marks, which the tokenizer joins to letters before it ignores case.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        words = split_words(pc.if_else(pc.match_substring_regex(texts, r"<\||\p{M}"), texts, plain))
        values = words.values.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in values if w not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        ids = [self.known[w] for w in values]
        sizes = np.array([len(x) // 4 for x in ids] or [0], np.int64)
        begins = np.cumsum(sizes) - sizes
        own = sizes[words.codes] if len(words.codes) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(own)])
        at = np.repeat(begins[words.codes] - ends[:-1], own) + np.arange(ends[-1]) if len(own) else np.zeros(0, np.int64)
        return np.frombuffer(b"".join(ids), np.uint32)[at], ends[words.offsets]


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids, closed by
    END_OF_DOCUMENT and cut where they exceed a sequence. Null texts count as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        for batch in text_slices(batches, "text"):
            ids, offsets = _Encoder.of(definition.value).encode(batch.column("text"))
            rows = []
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                own = np.append(ids[begin:end], np.uint32(END_OF_DOCUMENT))
                for piece, start in enumerate(range(0, len(own), sequence_tokens)):
                    part = own[start : start + sequence_tokens]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _best_fit(groups: list[list[int]], pieces: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """groups with the pieces added, each where the least room remains."""
    room = sorted((capacity - sum(lengths[i] for i in group), number) for number, group in enumerate(groups))
    for i in pieces:
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            left, number = room.pop(at)
            groups[number].append(i)
        else:
            left, number = capacity, len(groups)
            groups.append([i])
        insort(room, (left - lengths[i], number))
    return groups


def _fitness(groups: list[list[int]], lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, full ones beside empty ones."""
    return -len(groups), sum((sum(lengths[i] for i in group) / capacity) ** 2 for group in groups)


def _cross(one: list[list[int]], other: list[list[int]], lengths, capacity, rng) -> list[list[int]]:
    full = [g for g in other if sum(lengths[i] for i in g) >= WELL_FILLED * capacity]
    injected = [list(g) for g in full if rng.random() < 0.5]
    taken = {i for group in injected for i in group}
    kept, displaced = injected, []
    for group in one:
        weak = sum(lengths[i] for i in group) < WELL_FILLED * capacity and rng.random() < 0.5
        if weak or not taken.isdisjoint(group):
            displaced += [i for i in group if i not in taken]
        else:
            kept.append(list(group))
    displaced.sort(key=lambda i: -lengths[i])
    return _best_fit(kept, displaced, lengths, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, elite: list[list[list[int]]] = ()) -> list[list[int]]:
    """Groups of piece numbers, each of at most `capacity` in total, in as few groups as found."""
    rng = random.Random(seed)
    descending = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    population = [list(map(list, solution)) for solution in elite] or [_best_fit([], descending, lengths, capacity)]
    while len(population) < POPULATION:
        noisy = sorted(descending, key=lambda i: -lengths[i] * rng.uniform(0.8, 1))
        population.append(_best_fit([], noisy, lengths, capacity))
    fewest = -(-sum(lengths) // capacity)
    population.sort(key=lambda groups: _fitness(groups, lengths, capacity), reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0]) <= fewest:
            break
        one, other = rng.sample(population, 2)
        population.append(_cross(one, other, lengths, capacity, rng))
        population.sort(key=lambda groups: _fitness(groups, lengths, capacity), reverse=True)
        population.pop()
    return population[0]


def _island(capacity: int):
    def run(rows: pa.Table) -> pa.Table:
        """An island's best solution as the column `grp`."""
        rows = rows.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        groups = evolve(rows.column("length").to_pylist(), capacity, seed=rows.column("island")[0].as_py())
        number = np.empty(rows.num_rows, np.int64)
        for k, group in enumerate(groups):
            number[group] = k
        return rows.append_column("grp", pa.array(number))

    return run


def _last_island(capacity: int):
    def run(rows: pa.Table) -> pa.Table:
        """Crosses the migrated solutions and places every piece in its sequence."""
        rows = rows.sort_by([("island", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        count = rows.num_rows // ISLANDS
        elite = []
        for island in range(ISLANDS):
            solution: dict[int, list[int]] = {}
            for i, k in enumerate(rows.column("grp").slice(island * count, count).to_pylist()):
                solution.setdefault(k, []).append(i)
            elite.append(list(solution.values()))
        rows = rows.slice(0, count)
        lengths = rows.column("length").to_pylist()
        number, offset, filled = (np.empty(count, np.int64) for _ in range(3))
        for k, group in enumerate(evolve(lengths, capacity, seed=ISLANDS, elite=elite)):
            own = np.array([lengths[i] for i in group])
            number[group], offset[group], filled[group] = k, np.cumsum(own) - own, own.sum()
        rows = rows.drop_columns(["grp", "island"])
        return rows.append_column("grp", pa.array(number)).append_column("offset", pa.array(offset)).append_column("filled", pa.array(filled))

    return run


def _packed(pieces: DataFrame, capacity: int, last_digit: int) -> DataFrame:
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "salt"), F.lit(shards))
    dealt = pieces.withColumn("shard", shard)
    islands = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
    columns = f"{PIECES}, salt long, shard long"
    evolved = islands.groupBy("shard", "island").applyInArrow(_island(capacity), f"{columns}, island int, grp long")
    packed = evolved.groupBy("shard").applyInArrow(_last_island(capacity), f"{columns}, grp long, offset long, filled long")
    number = (F.col("shard") * 2 * SHARD_PIECES + F.col("grp")) * 2 + last_digit
    return packed.withColumn("sequence_id", number).drop("shard", "grp")


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Documents are tokenized whole and closed by one end token; only those longer than a
    sequence are cut, into full sequences and a rest. start counts the document's ids
    before the piece, offset the ids before it in its sequence; sequences have no gaps.
    Null and empty texts consist of the end token. Repeated rows are packed once each.
    """
    pieces = tokenized_pieces(documents, tokenizer_file, sequence_tokens)
    pieces = saved(pieces.withColumn("salt", F.monotonically_increasing_id()), "pieces")
    first = saved(_packed(pieces, sequence_tokens, 0), "packed")
    poor = F.col("filled") < 0.98 * sequence_tokens
    again = _packed(first.where(poor).drop("filled", "offset", "sequence_id"), sequence_tokens, 1)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return first.where(~poor).select(columns).union(again.select(columns))
