"""Pseudonyms of made-up personal data: formats, check sums, links between documents, and untouched text."""

import datetime as dt
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from waypoint.llm.pseudonyms import permute_number, permute_text, pseudonymise

# All of these are invented.
VALUES = [
    "jo.doe34@mail7.example.com", "4111111111111111", "4111 1111 1111 1111", "5500005555555559", "+1 (017) 555-7713", "152.143.123.131",
    "1999-12-31", "28.02.2004", "123-45-6789", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff", "24BE64439E3E49CF46B2D7C90F3602A3D0B907FF",
]


def luhn(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def test_formats_and_links(spark):
    texts = [f"Före {v}!! and {v}, then\n\tv 4.0 end." for v in VALUES]
    odd = [None, "", "no data: version 3. 1234 31/04/2001x", " ".join(VALUES)]
    docs = spark.createDataFrame(list(enumerate([*texts, *odd])), "doc_id long, text string").withColumn("n_replaced", F.lit("x"))
    out = {r["doc_id"]: r for r in pseudonymise(docs, "key").collect()}
    names = []
    for i, value in enumerate(VALUES):
        match = re.fullmatch(r"Före (.*)!! and (.*), then\n\tv 4\.0 end\.", out[i]["text"], re.S)
        assert match and match[1] == match[2] != value and out[i]["n_replaced"] == 2
        names.append(match[1])
        assert re.sub("[0-9]", "0", re.sub("[a-z]", "a", value)) == re.sub("[0-9]", "0", re.sub("[a-z]", "a", match[1])) or "." in value or len(value) == 40
    assert luhn(names[1]) == luhn(names[2]) == luhn(names[3]) == 0 and names[1][0] == "4"
    assert names[0].endswith("@mail7.example.com") and names[4].startswith("+1 (")
    assert all(0 <= int(x) < 256 for x in names[5].split("."))
    assert dt.date.fromisoformat(names[6]) and dt.datetime.strptime(names[7], "%d.%m.%Y")
    assert names[9].upper() == names[10] and re.fullmatch("[0-9a-f]{40}", names[9])
    n = len(VALUES)
    assert out[n]["text"] is None and [out[n + k]["text"] for k in (1, 2)] == odd[1:3] and [out[n + k]["n_replaced"] for k in range(3)] == [0, 0, 0]
    assert out[n + 3]["text"] == " ".join(names)
    assert pseudonymise(docs, "other").first()["text"] != out[0]["text"]


def test_permutations(spark):
    numbers = spark.range(17 * 43).select(permute_number(F.col("id"), (17, 43), "k").alias("n")).collect()
    assert sorted(r["n"] for r in numbers) == list(range(17 * 43))
    texts = spark.range(1000).select(permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("t")).collect()
    assert len({r["t"] for r in texts}) == 1000 and all(re.fullmatch(r"\d{3}", r["t"]) for r in texts)
    with pytest.raises(ValueError):
        pseudonymise(spark.createDataFrame([("a",)], "text string"), "")


def test_numbers_that_are_not_valid_stay(spark):
    """Time stamps, book numbers, wrong check digits, unissued social security numbers and impossible dates."""
    text = "stamp 1609459200000 isbn 9780306406157 card 4111111111111112 or 4111 1111 1111 1112, 000-12-3456 666-12-3456 912-12-3456 123-00-4567 123-45-0000, 2021-02-30 31.04.2001"
    docs = spark.createDataFrame([(text,), (f"{text} 4111111111111111",)], "text string")
    plain, mixed = pseudonymise(docs, "key").collect()
    assert plain["text"] == text and plain["n_replaced"] == 0
    assert mixed["text"].startswith(text) and mixed["n_replaced"] == 1 and "4111111111111111" not in mixed["text"]


def plain_permutation(value, sizes, key):
    """The same network in plain Python."""
    sides = list(divmod(value, sizes[1]))
    for turn in range(6):
        side = turn % 2
        digest = hashlib.sha256(f"{key}|{turn}|{sides[1 - side]}".encode()).hexdigest()
        sides[side] = (sides[side] + int(digest[:12], 16)) % sizes[side]
    return sides[0] * sizes[1] + sides[1]


def test_dates_and_social_numbers_equal_a_plain_version(spark):
    first = dt.date(1900, 1, 1)
    days = [first, dt.date(2004, 2, 29), dt.date(2099, 12, 31)]
    numbers = [(1, 1, 1), (665, 99, 9999), (667, 1, 1), (899, 99, 9999), (123, 45, 6789)]
    written = lambda number: "{:03}-{:02}-{:04}".format(*number)
    values = [d.isoformat() for d in days] + [written(n) for n in numbers]
    expected = [(first + dt.timedelta(plain_permutation((d - first).days, (17, 4297), "k"))).isoformat() for d in days]
    areas = [a for a in range(1, 900) if a != 666]
    for area, group, serial in numbers:
        rest, new_serial = divmod(plain_permutation((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, (898 * 99, 9999), "k"), 9999)
        expected.append(written((areas[rest // 99], rest % 99 + 1, new_serial + 1)))
    docs = spark.createDataFrame([(v,) for v in values], "text string").coalesce(1)
    assert [r["text"] for r in pseudonymise(docs, "k").collect()] == expected
