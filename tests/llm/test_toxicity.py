"""The classifier chain on made-up texts: held-out accuracy with noisy labels, and odd rows."""

import random

from waypoint.llm.toxicity import fit_chain, score_toxicity

BAD = ["blarg", "snuk", "fimp"]  # made-up insults
MILD = ["hmpf", "grr"]


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rude, toxic = rng.random() < 0.3, rng.random() < 0.15
        text = ["".join(rng.choices("abcdef", k=3)) for _ in range(rng.choice([10, 80, 600]))]
        for words in [MILD] * (rude or toxic) + [BAD] * toxic:
            text[rng.randrange(len(text))] = rng.choice([str.upper, str])(rng.choice(words)) + rng.choice(["", "!!", ","])
        if toxic and not any(w.strip("!,").lower() in BAD for w in text):
            text.append(BAD[0])
        rows.append((i, " ".join(text), int(rude or toxic), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, rude int, toxic int"
    rng = random.Random(5)
    train = spark.createDataFrame(made_up(1500, 1), schema)
    noisy = spark.createDataFrame([(i, r, t if rng.random() > 0.04 else 1 - t) for i, _, r, t in made_up(1500, 1)] + [(3, 0, 0), (None, 1, 1), (9999, None, 1)], "doc_id long, rude int, toxic int")
    chain = fit_chain(train.drop("rude", "toxic"), noisy, ["rude", "toxic"])
    tests = made_up(500, 2) + [(1000, None, 0, 0), (1001, "", 0, 0)]
    out = score_toxicity(spark.createDataFrame(tests, schema), chain).toPandas()
    assert len(out) == 502
    assert ((out["toxic_score"] > 0.5) == (out["toxic"] == 1)).mean() > 0.98
    assert ((out["rude_score"] > 0.5) == (out["rude"] == 1)).mean() > 0.95


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    chain = fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert score_toxicity(docs, chain).first()["toxic_score"] == 0.5
