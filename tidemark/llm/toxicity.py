"""Scores toxicity with a grammar of weighted finite-state transducers.

Words map to symbols: insult, violence, target (whom is spoken to), intent, negation, report
(someone else is quoted) or other. Small transducers each know one pattern: an insult counts
its own weight, more when it is aimed at someone, less when negated or reported, before or
after; violence counts only after an intent. They are composed into a single machine, which
reads every clause from end to end and adds up the weights. A text's score comes from its
clauses, so the same word may count in one sentence and not in the next.

The insult vocabulary is learned from labelled texts, as whole words and as word stems, and
so is how much negation and reported speech really excuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keeps_column_names
from tidemark.llm.words import split_words, text_slices

# Words known beforehand; labelled texts add to the insults and correct their weights.
INSULTS = "asshole bastard bitch clown coward disgusting dumb fool idiot imbecile jerk loser moron pathetic pig scum stupid trash vermin worthless".split()
VIOLENCE = "beat burn crush destroy hurt kill murder punch shoot slaughter stab strangle".split()
TARGETS = "he her him she them they thou u ur y'all you your yours du dich dir ihr euch sie tu toi vous ils elles tú vosotros usted ustedes ellos".split()
INTENTS = "gonna i'd must shall should want will i'll we'll werde werden vais allons voy vamos".split()
NEGATIONS = "ain't aren't can't couldn't didn't doesn't don't hasn't haven't isn't shouldn't wasn't weren't won't wouldn't neither never no nobody none nor not without kein keine nicht nie jamais ne pas nunca sin".split()
REPORTS = "alleged called claimed quote quoted reported said says tweeted wrote sagte schrieb disait écrit dijo escribió".split()
SYMBOLS = {w: s for s, words in (("violence", VIOLENCE), ("target", TARGETS), ("intent", INTENTS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}
SYMBOLS |= {"going": "going", "to": "to"}  # together an intent

# For each transducer, (state, symbol) -> (next state, name of the weight it adds). States
# without an entry for a symbol stay; "other" stands for every symbol not listed.
TRANSDUCERS = {
    "insult": {(0, "insult"): (0, "word")},
    "aimed": {(0, "target"): (1, None), (1, "insult"): (1, "aimed"), (0, "insult"): (2, None), (2, "target"): (1, "aimed")},
    "negated": {
        # Negation reaches over three words: "don't look like an ...".
        (0, "negation"): (1, None), (1, "other"): (2, None), (2, "other"): (3, None), (3, "other"): (4, None), (4, "other"): (0, None),
        **{(state, word): (0, "negated") for state in (1, 2, 3, 4) for word in ("insult", "violence")},
    },
    "reported": {
        (0, "report"): (1, None), (1, "insult"): (1, "reported"), (1, "violence"): (1, "reported"),
        # Or the report follows within three words: "..., he said".
        (0, "insult"): (2, None), (0, "violence"): (2, None), (2, "other"): (3, None), (3, "other"): (4, None), (4, "other"): (0, None),
        (2, "report"): (1, "reported"), (3, "report"): (1, "reported"), (4, "report"): (1, "reported"),
    },
    "threat": {
        (0, "intent"): (1, None), (0, "going"): (3, None), (3, "to"): (1, None), (3, "other"): (0, None),
        (1, "violence"): (2, None), (2, "target"): (0, "threat"),
    },
}
SETTLED = 4  # other words in a row, after which more of them change no state
WEIGHTS = {"aimed": 0.5, "negated": -5.0, "reported": -4.0, "threat": 7.0}
NO_EVIDENCE = -4.0
STEMS = (4, 5, 6, 7, 8, 9)
LABELLED_ROWS = 20_000
EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
# A mark before a closing quotation mark may have who said it after it.
CLAUSE_END = re.compile(r"""[.;][^\w"”»]*$|[!?][^\w"”»]*$|\.["”»]\W*$""")


def compose(transducers: dict[str, dict]) -> list[dict[str, tuple[int, tuple[str, ...]]]]:
    """One machine that does what all the transducers do side by side.

    Its states are the combinations of theirs that can be reached, numbered from 0. For each,
    it gives the next state and the names of all weights added, by symbol.
    """
    symbols = {"insult", "other", *SYMBOLS.values()}
    start = (0,) * len(transducers)
    numbers, waiting, machine = {start: 0}, [start], []
    for states in waiting:
        steps = {}
        for symbol in symbols:
            following, added = [], []
            for state, arcs in zip(states, transducers.values()):
                state, weight = arcs.get((state, symbol)) or arcs.get((state, "other")) or (state, None)
                following.append(state)
                added += [weight] if weight else []
            target = tuple(following)
            if target not in numbers:
                numbers[target] = len(numbers)
                waiting.append(target)
            steps[symbol] = (numbers[target], tuple(added))
        machine.append(steps)
    return machine


MACHINE = compose(TRANSDUCERS)


@dataclass(frozen=True)
class Grammar:
    insults: dict[str, float]  # weight of each word, and of each stem followed by *
    weights: dict[str, float] = field(default_factory=lambda: dict(WEIGHTS))

    def insult(self, word: str) -> float:
        """Weight of a lower-case word as an insult, 0 if it is none."""
        stems = (self.insults.get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n)
        return self.insults.get(word) or max(stems, default=0.0)

    def clause(self, symbols: list[tuple[str, float, int]]) -> tuple[float, set[str]]:
        """Total weight of a clause, and the names of the weights that took part.

        Each symbol comes with its own weight and the number of other words before it.
        """
        state, total, used = 0, 0.0, set()
        for symbol, own, others in symbols:
            for _ in range(min(others, SETTLED)):
                state, _ = MACHINE[state]["other"]
            state, added = MACHINE[state][symbol]
            for weight in added:
                total += own if weight == "word" else self.weights[weight]
                used.add(weight)
        return total, used


def _clean(word: str) -> str:
    return EDGES.sub("", word.lower().replace("’", "'"))


def clauses_of(texts: pa.Array, grammar: Grammar) -> list[list[tuple[float, set[str]]]]:
    """For each text the clauses that hold an insult or violence, as (weight, names used)."""
    words = split_words(texts)
    symbols, weights, ends = [], [], np.zeros(len(words.values), bool)
    for i, word in enumerate(words.values.to_pylist()):
        clean = _clean(word)
        weight = grammar.insult(clean)
        symbols.append("insult" if weight else SYMBOLS.get(clean, "other"))
        weights.append(weight)
        ends[i] = CLAUSE_END.search(word) is not None
    found: list[list[tuple[float, set[str]]]] = [[] for _ in range(len(texts))]
    if not len(words.codes):
        return found
    telling = np.array([s in ("insult", "violence") for s in symbols])
    at = np.flatnonzero(np.array([s != "other" for s in symbols])[words.codes])
    # Where clauses begin: after an end mark, and with each text.
    begins = np.unique(np.concatenate([words.offsets, np.flatnonzero(ends[words.codes]) + 1]))
    clause = np.searchsorted(begins, at, side="right") - 1
    chosen = np.isin(clause, clause[telling[words.codes[at]]])
    at, clause = at[chosen], clause[chosen]
    others = at - np.maximum(begins[clause], np.concatenate([[0], at[:-1] + 1]))
    codes = words.codes[at]
    bounds = np.flatnonzero(np.concatenate([[True], clause[1:] != clause[:-1], [True]])) if len(at) else []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        text = int(np.searchsorted(words.offsets, at[start], side="right")) - 1
        found[text].append(grammar.clause([(symbols[c], weights[c], n) for c, n in zip(codes[start:stop].tolist(), others[start:stop].tolist())]))
    return found


def score(clauses: list[tuple[float, set[str]]]) -> float:
    """Probability-like score of a text from its clauses; the strongest one decides."""
    total = NO_EVIDENCE + max([0.0, *(weight for weight, _ in clauses)])
    return 1 / (1 + math.exp(-total))


def _weight(toxic: int, clean: int) -> float:
    """Weight that alone gives a text the odds of being toxic that texts with the word have.

    Bounded, so that negation and reported speech can outweigh any word.
    """
    return min(6.5, max(0.1, math.log((toxic + 2) / (clean + 1)) - NO_EVIDENCE))


def _terms(batches):
    """Texts of each label that hold a word or stem, summed within a slice."""
    for batch in text_slices(batches, "text"):
        labels, counts = batch.column("toxic").to_pylist(), (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), labels):
            words = {_clean(w) for w in set((text or "").split())} - {""}
            stems = {w[:n] + "*" for w in words for n in STEMS if len(w) > n}
            counts[bool(label)].update(words | stems)
        terms = list(counts[0] | counts[1])
        columns = [terms, [counts[1][t] for t in terms], [counts[0][t] for t in terms]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["term", "toxic", "clean"])


def _excuses(grammar: Grammar):
    def count(batches):
        """Texts whose every telling clause is negated or reported, by label."""
        for batch in text_slices(batches, "text"):
            rows = []
            for clauses, label in zip(clauses_of(batch.column("text"), grammar), batch.column("toxic").to_pylist()):
                for name in ("negated", "reported"):
                    if clauses and all(name in used for _, used in clauses):
                        rows.append((name, int(bool(label)), int(not label)))
            if rows:
                types = (pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["name", "toxic", "clean"])

    return count


def learn_grammar(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Grammar:
    """Learns the vocabulary from at most labelled_rows labelled texts, chosen by a hash of doc_id.

    labels has doc_id and toxic (0 or 1); rows with a null are ignored. A term joins the
    vocabulary when it is found almost only in toxic texts, and in too many of them for
    chance given how many terms were tried. All such terms are kept; the number of labelled
    rows bounds them. Without labels the built-in words remain.
    """
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    rated = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = chosen.agg(F.avg("toxic")).first()[0] or 0.0
    terms = rated.mapInArrow(_terms, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # With `share` of all texts toxic, n texts with a term are all toxic by chance with
    # probability share ** n; a million terms may be tried.
    enough = math.ceil(math.log(1e-7) / math.log(min(max(share, 1e-3), 0.9)))
    known = F.col("term").isin(INSULTS)
    telling = known | ((F.col("toxic") >= enough) & (F.col("clean") <= 0.1 * F.col("toxic")))
    rows = terms.where(telling).collect()
    insults = dict.fromkeys(INSULTS, _weight(0, 0)) | {r.term: _weight(r.toxic, r.clean) for r in rows}
    grammar = Grammar(insults)
    weights = dict(WEIGHTS)
    excused = rated.mapInArrow(_excuses(grammar), "name string, toxic long, clean long").groupBy("name").agg(F.sum("toxic"), F.sum("clean"))
    for name, toxic, clean in excused.collect():
        weights[name] *= min(1.0, 2 * (clean + 1) / (clean + toxic + 2))
    return Grammar(insults, weights)


@keeps_column_names
def score_toxicity(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """documents with `score` (0 to 1, higher is likelier toxic) and `predicted` (1 from 0.5).

    Only the text matters. Whole texts are read; null and empty ones get the score of a text
    without any sign of toxicity. Input columns with the names of added ones are replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("score", "predicted")]
    documents = documents.select(*columns)

    def rate(batches):
        for batch in text_slices(batches, "text"):
            scores = np.array([score(clauses) for clauses in clauses_of(batch.column("text"), grammar)])
            results = [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *results], names=[*columns, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(rate, f"{schema}, score double, predicted int")
