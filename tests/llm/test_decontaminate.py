"""Leaks of made-up benchmark items: copies, changed values, inconsistent values and clean texts."""

from waypoint.llm.decontaminate import find_leaks

ITEM = "Yesterday Anna bought 12 apples for 3 dollars each, and then Anna gave 5 apples to her friend Boris. How much did the 12 apples cost?"
PLAIN = "which of these gases makes up most of the air around us"


def test_leaks(spark):
    filler = "Some other words stand here before and after it. "
    texts = {
        1: filler * 3 + ITEM + " " + filler,
        2: filler + ITEM.replace("Anna", "Carla").replace("12", "40").replace("Boris", "Emil").replace("dollars", "euros"),
        3: ITEM.replace("12", "40", 1),  # one number, two values
        4: filler + "\n### " + PLAIN.upper() + "?!",
        5: filler * 20,
        6: None,
        7: "",
        8: "which of these gases makes up very little",
        9: " ".join(str(n) for n in range(500)),
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1]), (None, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM), (11, PLAIN), (12, "too short"), (13, None), (14, "1 2 3 4 5 6 7 8")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["share"], r["altered"]) for r in find_leaks(docs, items).collect()}
    assert found.keys() == {(1, 10), (2, 10), (4, 11)}
    assert found[1, 10] == (1.0, False) and found[2, 10] == (1.0, True) and found[4, 11] == (1.0, False)
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_capitals(spark):
    """After a comma or a number, a word in capitals looks like a name."""
    item = "in a small town, the old baker, his wife, their son, and 12 of the guests, sold bread; who of them, if any, ate cake"
    docs = spark.createDataFrame([(1, f"Before it. {item.upper()}. After it."), (2, item)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 5, 1.0, False), (2, 5, 1.0, False)]


def test_items_of_values(spark):
    """Questions made mostly of numbers are found with the same numbers only."""
    items = [(1, "Add 12, 15, 18, 21, 24 and 30."), (2, "What is 17 * 23?"), (3, "What is it?")]
    texts = ["Now: add 12, 15, 18, 21, 24 and 30. Done", "Add 13, 16, 19, 22, 25 and 31.", "So what is 17 * 23? What is it?", "What is 18 * 23?", "what is 17 * 23", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1.0, False), (2, 2, 1.0, False), (4, 2, 1.0, False)]


def test_names_that_start_sentences(spark):
    """A made-up question whose only change is a name, mostly at the start of sentences."""
    item = "Tom has 3 apples. Tom buys 4 more. Tom eats 2. How many apples does Tom have now?"
    texts = ["Before it. " + item.replace("Tom", "Ann"), item, item.replace("Tom", "Ann", 2), "Tom has a dog. Tom likes it. How many dogs does Tom have now?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["altered"]) for r in found if r["share"] == 1} == {(0, True), (1, False)}
    assert 3 not in {r["doc_id"] for r in found}
