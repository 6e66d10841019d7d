import random

from tidemark.llm.quality import grade_documents, train_quality_model

from texts import SCHEMA, documents, words


def graded(rng, grade):
    """Made-up text that repeats itself the more, the lower its grade (0 to 2)."""
    own = words(rng, 80)
    return " ".join(rng.choice(own[:4]) if rng.random() < (0.9, 0.45, 0.0)[grade] else w for w in own)


def test_held_out_grades(spark):
    rng = random.Random(3)
    grades = [i % 3 for i in range(900)]
    df = documents(spark, [(i, graded(rng, g), "en", "s", 1) for i, g in enumerate(grades)]).cache()
    ratings = spark.createDataFrame([(i, float(g)) for i, g in enumerate(grades) if i < 600] + [(1, None), (None, 1.0)], "doc_id long, rating double")
    model = train_quality_model(df, ratings)
    assert model.grades == [0.0, 1.0, 2.0] and model.thresholds[0] < model.thresholds[1]
    held_out = grade_documents(df, model, wanted=1).where("doc_id >= 600").collect()
    assert sum(round(r.expected_grade) == grades[r.doc_id] for r in held_out) >= 0.85 * len(held_out)
    assert sum(r.kept == (grades[r.doc_id] >= 1) for r in held_out) >= 0.93 * len(held_out)


def test_without_ratings_or_texts(spark):
    df = documents(spark, [(1, "a b c", "en", "s", 1), (2, "", None, None, 0), (3, None, None, None, None)])
    none = train_quality_model(df, spark.createDataFrame([], "doc_id long, rating double"))
    assert [(r.expected_grade, r.kept) for r in grade_documents(df, none).collect()] == [(None, True)] * 3
    one = train_quality_model(df, spark.createDataFrame([(1, 4.0)], "doc_id long, rating double"))
    assert [(r.expected_grade, r.kept) for r in grade_documents(df, one).collect()] == [(4.0, True)] * 3
    assert grade_documents(spark.createDataFrame([], SCHEMA), one).count() == 0
