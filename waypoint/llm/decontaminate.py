"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into placeholders of their kind. Each document is first cut into
chunks of half a WINDOW of template words; every window it shares with the benchmark holds such a chunk whole, so only documents with a
known chunk go on. Their windows at all places are hashed and joined with those of the benchmark. Where windows match, each value of the benchmark's text must
stand for one value in the document throughout; a chance match of a common phrase pattern does not hold that.

Chunks and windows are also compared word for word in lower case. This finds copies in capitals, whose words look like names, and
questions made mostly of values, whose templates fit too much else. All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 6
#: Part of an item's windows that a document must hold.
SHARE = 0.5
#: Benchmark windows up to this number are sent to all tasks (some 60 MB); more are joined by shuffling.
BROADCAST_WINDOWS = 1_000_000
UNITS = (
    "mm cm m km in ft yd mi mile miles mg g kg t oz lb lbs pounds ml l liters litres gallons s sec seconds min minutes h hr hours "
    "days weeks months years mph kmh percent dollars euros cents usd eur gbp degrees c f k w kw v a hz"
).split()
#: Stands before names and units inside a text; it sorts before all digits and letters.
_MARK = "\x02"


def _words(text: Column) -> Column:
    """The words of a text in order; those that fill a slot start with a digit or the mark."""
    names = r"(?=\p{Lu})(?<=[\p{Ll}\p{N},;:] )"
    units = rf"(?<=\p{{N}} )(?=(?:{'|'.join(UNITS)})\b)"
    marked = F.regexp_replace(text, f"{names}|{units}", _MARK)
    # ASCII, Latin-1 and typographic signs part words, but for points and commas inside numbers.
    signs = r"\x00\x01\x03-+\-/:-@\[-`{-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u206F\u3000-\u303F"
    words = F.filter(F.split(marked, rf"(?:[{signs}]++|[.,](?!\d))+"), lambda w: w != "")
    # What is a name inside a sentence is one at its start too. Passing the words through a one-element array works them out once.
    is_name = lambda w: (w < "\x03") & (F.substring(w, 2, 1) != F.lower(F.substring(w, 2, 1)))
    known = F.transform(F.array(words), lambda ws: F.struct(ws.alias("words"), F.array_distinct(F.filter(ws, is_name)).alias("names")))

    def marked_name(word: Column, names: Column) -> Column:
        name = F.concat(F.lit(_MARK), word)
        return F.when(~word.between("a", "{") & F.array_contains(names, name), name).otherwise(word)

    return F.element_at(F.transform(known, lambda k: F.when(F.size(k["names"]) == 0, k["words"]).otherwise(F.transform(k["words"], lambda w: marked_name(w, k["names"])))), 1)


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1) <= "9"


def _template(word: Column) -> Column:
    """The word in lower case, or a placeholder for a number, name or unit."""
    second = F.substring(word, 2, 1)
    kind = F.when(F.substring(word, 1, 1) != _MARK, "0").when(second != F.lower(second), "1").otherwise("2")
    # With the mark, a placeholder differs from every plain word.
    return F.when(_is_slot(word), F.concat(F.lit(_MARK), kind)).otherwise(F.lower(word))


def _plain(word: Column) -> Column:
    """The word in lower case, whatever it is."""
    return F.lower(F.ltrim(word, F.lit(_MARK)))


def _runs(words: str, size: int, step: int = 1) -> Column:
    """Hashes of `size` words in a row, from every `step`-th place; there must be so many words."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1, F.lit(step)), lambda i: F.xxhash64(F.slice(words, i, size)))


def template_chunks(rows: DataFrame, text: str, step: int, *keys: str) -> DataFrame:
    """Hashes of half a WINDOW of words, as templates and plain, at every `step`-th place: the keys and chunk."""
    size = WINDOW // 2
    words = rows.select(*keys, _words(F.coalesce(text, F.lit(""))).alias("words"))
    words = words.select(*keys, F.transform("words", _template).alias("template"), F.transform("words", _plain).alias("plain"))
    hashes = [_runs(form, size, step) for form in ("template", "plain")]
    # A filter on the size would have the words worked out twice.
    return words.select(*keys, F.explode(F.when(F.size("template") >= WINDOW, F.array_union(*hashes))).alias("chunk"))


def template_windows(rows: DataFrame, text: str, *keys: str) -> DataFrame:
    """Each window of a text: the keys, place, hash of its template, slots (the values in it, or NULL) and exact.

    A window with values comes a second time with exact=true and the hash of its plain words.
    """
    words = rows.select(*keys, _words(F.coalesce(text, F.lit(""))).alias("words"))
    words = words.withColumns({"filled": F.exists("words", _is_slot), "template": F.transform("words", _template), "plain": F.transform("words", _plain)})

    def window(i: Column, form: str, exact: bool) -> Column:
        slots = F.transform(F.filter(F.slice("words", i, WINDOW), _is_slot), F.lower)
        return F.struct(i.alias("place"), F.xxhash64(F.slice(form, i, WINDOW)).alias("hash"), F.when(F.col("filled"), slots).alias("slots"), F.lit(exact).alias("exact"))

    places = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - WINDOW + 1))
    valued = F.when(F.col("filled"), F.filter(places, lambda i: F.exists(F.slice("words", i, WINDOW), _is_slot)))
    plain = F.coalesce(F.transform(valued, lambda i: window(i, "plain", True)), F.array())
    return words.select(*keys, F.inline(F.concat(F.transform(places, lambda i: window(i, "template", False)), plain)))


def short_copies(source: DataFrame, items: DataFrame) -> DataFrame | None:
    """Word-for-word copies of items shorter than a WINDOW that hold both values and words: doc_id and item_id; None without such items."""
    words = items.select("item_id", _words(F.col("item_text")).alias("words")).filter(F.size("words").between(WINDOW // 2, WINDOW - 1))
    words = words.filter(F.exists("words", _is_slot) & F.exists("words", lambda w: ~_is_slot(w)))
    short = words.select("item_id", F.size("words").alias("size"), F.xxhash64(F.transform("words", _plain)).alias("hash"))
    sizes = [r["size"] for r in short.select("size").distinct().collect()]
    if not sizes:
        return None
    texts = source.select("doc_id", F.transform(_words(F.coalesce("doc_text", F.lit(""))), _plain).alias("plain"))
    runs = [F.when(F.size("plain") >= n, _runs("plain", n)).otherwise(F.array().cast("array<bigint>")) for n in sizes]
    return texts.select("doc_id", F.explode(F.array_distinct(F.concat(*runs))).alias("hash")).join(short, "hash").select("doc_id", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, share (of the item's windows) and altered.

    `altered` says that a number, name or unit differs from the benchmark's. Windows with more slots than words count only where
    the values are the same, and so do items of three to five words. Shorter items, items of three to five words without a value and windows
    of values alone are too common to tell a leak. Rows of one id count as one document, and so do items. Rows without an id or text are skipped.
    """
    items = benchmark.select(benchmark[item_col].alias("item_id"), benchmark[item_text_col].alias("item_text")).dropna()
    known = template_windows(items, "item_text", "item_id").select("item_id", F.col("place").alias("at"), "hash", F.col("slots").alias("asked"), "exact")
    values = F.coalesce(F.size("asked"), F.lit(0))
    # A place where other values may stand as well.
    known = known.withColumn("open_at", F.when(values <= WINDOW // 2, F.col("at"))).filter((values < WINDOW) & (F.col("exact") | F.col("open_at").isNotNull())).drop("exact")
    totals = known.groupBy("item_id").agg(F.countDistinct("at").alias("windows"), F.countDistinct("open_at").alias("open_windows"))
    few = known.count() <= BROADCAST_WINDOWS
    if few:
        known, totals = F.broadcast(known), F.broadcast(totals)
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("doc_text")).filter(F.col("doc_id").isNotNull())
    chunks = template_chunks(items, "item_text", 1, "item_id").distinct().join(totals, "item_id")
    chunks = F.broadcast(chunks) if few else chunks
    # Half the windows of an item hold two chunks or more, unless it has six windows at most.
    met = template_chunks(source, "doc_text", WINDOW // 2, "doc_id").join(chunks, "chunk").groupBy("doc_id", "item_id").agg(
        F.size(F.collect_set("chunk")).alias("chunks"), F.first("open_windows").alias("windows")
    )
    likely = met.filter("chunks > 1 or windows <= 6").select("doc_id").distinct()
    hits = template_windows(source.join(likely, "doc_id", "left_semi"), "doc_text", "doc_id").join(known, "hash")
    # Plain words that match hold the same values, even where capitals hide which words are names.
    hits = hits.withColumn("slots", F.when(F.col("exact") | (F.coalesce(F.size("slots"), F.lit(0)) < 1), F.col("asked")).otherwise(F.col("slots")))
    pairs = F.when(F.size("asked") > 0, F.arrays_zip(F.col("asked"), F.col("slots")))
    # One shift for each stretch of a document that follows the item word by word.
    stretches = hits.groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("found"), F.collect_set("open_at").alias("open_found"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")
    )
    asked = F.array_distinct(F.transform("pairs", lambda p: p["asked"]))
    steady = stretches.filter(F.size(asked) == F.size("pairs"))
    distinct = lambda name: F.size(F.array_distinct(F.flatten(F.collect_list(name))))
    whole = steady.groupBy("doc_id", "item_id").agg(
        distinct("found").alias("n"), distinct("open_found").alias("open_n"), F.max(F.exists("pairs", lambda p: p["asked"] != p["slots"])).alias("altered")
    )
    share = F.greatest(F.col("n") / F.col("windows"), F.when(F.col("open_windows") > 0, F.col("open_n") / F.col("open_windows")))
    found = whole.join(totals, "item_id").filter(share >= SHARE).select("doc_id", "item_id", share.alias("share"), "altered")
    short = short_copies(source, items)
    return found if short is None else found.union(short.select("doc_id", "item_id", F.lit(1.0), F.lit(False)))
