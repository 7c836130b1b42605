"""Language identification: held-out accuracy on texts made up from the syllables of invented languages."""

import random

from pyspark.sql import functions as F

from waypoint.llm.language_id import fit_language_model, predict_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "té"], "bb": ["ber", "sch", "ung", "lo"], "cc": ["ção", "que", "mi", "os"]}


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.choice([3, 20, 300]))]
        rows.append((i, " ".join(words).title(), lang if i % 10 else None, 7))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string, score int"
    model = fit_language_model(spark.createDataFrame(made_up(600, 1), schema))
    assert model.languages == ["aa", "bb", "cc"]
    tests = [r for r in made_up(300, 2) if r[2]]
    tests[100:100] = [(1000, None, None, 1), (1001, "12 .. 3", None, 1), (1002, "", None, 1)]
    out = predict_languages(spark.createDataFrame(tests, schema).coalesce(1), model).toPandas()
    known = out[out["lang"].notna()]
    assert (known["lang"] == known["lang_pred"]).mean() > 0.98
    assert out["score"].between(0, 1).all() and known["score"].mean() > 0.9
    odd = out[out["lang"].isna()]
    assert set(odd["lang_pred"]) == {"und"} and (odd["score"] == 0).all() and len(odd) == 3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    out = predict_languages(docs, fit_language_model(docs)).first()
    assert (out["lang_pred"], out["score"]) == ("und", 0.0)


def test_neighbours_do_not_matter(spark):
    rows = [(i, text) for i, text in enumerate(["", "ka lo", None, "b", "1", "berung", "", "ção", "x"] * 20)]
    model = fit_language_model(spark.createDataFrame(made_up(300, 3), "doc_id long, text string, lang string, score int"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (sorted(map(tuple, predict_languages(d, model).collect()), key=lambda r: r[0]) for d in (docs.coalesce(1), docs.repartition(60)))
    assert one == many
    assert {r[1] for r in one if r[2] == "und"} == {"", None, "1"}
