import random

from tidemark.llm.toxicity import Grammar, learn_grammar, score, score_toxicity

from texts import SCHEMA, documents, words


def total(text, grammar):
    import pyarrow as pa

    from tidemark.llm.toxicity import clauses_of

    return score(clauses_of(pa.array([text]), grammar)[0])


def test_the_clause_decides_not_the_word():
    grammar = Grammar({"idiot": 5.0})
    assert total("You are an idiot.", grammar) > 0.5
    assert total("You are not an idiot.", grammar) < 0.5
    assert total("The paper said he is an idiot.", grammar) < 0.5
    assert total("He said so. You idiot!", grammar) > 0.5
    assert total("I will kill you.", grammar) > 0.5
    assert total("Frost will kill plants.", grammar) < 0.5
    assert total("He wrote: you idiot.", grammar) < 0.5
    assert total('"You idiot," he said.', grammar) < 0.5
    assert total('"You idiot!" he said.', grammar) < 0.5
    assert total("You don’t look like an idiot. She wasn't an idiot.", grammar) < 0.5
    assert total("I'm going to kill you.", grammar) > 0.5
    assert total("I'm going home, frost may kill you.", grammar) < 0.5


def test_clauses_of_any_length_are_read_whole():
    grammar = Grammar({"idiot": 5.0})
    for n in (1, 30, 5000):
        assert total("The doctor said " + "very " * n + "calmly that he is an idiot.", grammar) < 0.5
        assert total("You " + "really " * n + "idiot", grammar) > 0.5


def test_learns_words_and_stems_it_does_not_know(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 8 == 0
        own = words(rng, 40)
        if toxic:  # made-up insults: one fixed word, or a fixed stem with any ending
            own[rng.randrange(40)] = rng.choice(["Zorbel!", "zukkra" + "".join(words(rng, 1))])
        rows.append((i, " ".join(own), "en", "s", 1))
        labels.append((i, int(toxic)))
    df = documents(spark, rows).cache()
    grammar = learn_grammar(df, spark.createDataFrame(labels[:400] + [(None, 1), (3, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in score_toxicity(df, grammar).collect()}
    assert all(got[i].predicted == label for i, label in labels[400:])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())


def test_odd_rows(spark):
    grammar = learn_grammar(documents(spark), spark.createDataFrame([], "doc_id long, toxic int"))
    df = documents(spark, [(1, None, None, None, None), (None, "", None, None, 0), (3, "you moron", None, None, 0)])
    assert sorted((r.doc_id or 0, r.predicted) for r in score_toxicity(df, grammar).collect()) == [(0, 0), (1, 0), (3, 1)]
    assert score_toxicity(spark.createDataFrame([], SCHEMA), grammar).count() == 0
