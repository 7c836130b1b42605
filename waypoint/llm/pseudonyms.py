"""Replace personal numbers, addresses and dates by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves: a card number stays a card
number with a valid check digit, a date stays a date. Equal values get equal pseudonyms in all documents, so links
survive, and nobody can undo them without the key. All work is done by built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
_START, _STOP = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([./])(?:0[1-9]|1[0-2])\1(?:19|20)\d\d)"
#: Payment cards start with 2 to 6; time stamps in milliseconds and book numbers do not.
CARD = r"(?:[2-6]\d{12,18}|[2-6]\d{3}([ -])\d{4}\2\d{4}\2\d{1,7})"
PHONE = (
    r"(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?(?!\.?\d)){2,5}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\3\d{4})"
)
#: No number is issued with the area 000, 666 or 900 and above, or with zeros only in another part.
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
SECRET = r"[0-9A-Fa-f]{32,128}"
#: The first that fits wins.
PATTERN = f"{EMAIL}|{_START}(?:{ADDRESS}|{DATE}|{CARD}|{SOCIAL}|{PHONE}|{SECRET}){_STOP}"
#: 1900-01-01 to 2099-12-31 are 17 * 4297 days.
_FIRST_DAY, _DAY_FACTORS = "1900-01-01", (17, 4297)


def _digest(key: str, turn: int, other: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|{turn}|"), other.cast("string")), 256)


def _number(digest: Column, start: Column | int, size: int) -> Column:
    return F.conv(F.substring(digest, F.lit(start) if isinstance(start, int) else start, F.lit(size)), 16, 10).cast("long")


def _round(side: str, other: str, key: str, turn: int, change: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    """One round: change one side of a state by a digest of the other side."""

    def apply(state: Column) -> Column:
        sides = {side: change(state[side], _digest(key, turn, state[other])), other: state[other]}
        return F.struct(sides["l"].alias("l"), sides["r"].alias("r"))

    return apply


def permute_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute the numbers 0 to sizes[0] * sizes[1] - 1."""
    left, right = F.floor(value / sizes[1]), F.pmod(value, F.lit(sizes[1]))
    state = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    # Passing each state through a one-element transform evaluates it once a round, not twice.
    states = F.array(state)
    for turn in range(ROUNDS):
        side, other = "lr"[turn % 2], "rl"[turn % 2]
        states = F.transform(states, _round(side, other, key, turn, lambda part, digest, n=sizes[turn % 2]: F.pmod(part + _number(digest, 1, 12), F.lit(n))))
    return F.element_at(F.transform(states, lambda s: s["l"] * sizes[1] + s["r"]), 1)


def _shifted(part: Column, digest: Column) -> Column:
    """Each digit and letter moved on within its kind, by an amount from the digest; other signs stay."""

    def move(sign: Column, i: Column) -> Column:
        by = _number(digest, (F.pmod(i, F.lit(32)) * 2 + 1).cast("int"), 2)
        code = F.ascii(sign)
        turned = lambda first, size: F.char(first + F.pmod(code - first + by, F.lit(size)))
        return F.when(sign.between("0", "9"), turned(48, 10)).when(sign.between("a", "z"), turned(97, 26)).when(sign.between("A", "Z"), turned(65, 26)).otherwise(sign)

    return F.array_join(F.transform(F.split(part, ""), move), "")


def _shifted_hex(part: Column, digest: Column) -> Column:
    return F.array_join(
        F.transform(F.split(part, ""), lambda s, i: F.lower(F.hex(F.pmod(F.conv(s, 16, 10).cast("long") + _number(digest, (F.pmod(i, F.lit(32)) * 2 + 1).cast("int"), 2), F.lit(16))))), ""
    )


def permute_text(value: Column, key: str, shift=_shifted) -> Column:
    """Permute all texts that have the same kind of sign (digit, small or capital letter, other) at each place."""
    half = F.floor(F.char_length(value) / 2).cast("int")
    states = F.array(F.struct(F.substring(value, F.lit(1), half).alias("l"), F.substring(value, half + 1, F.char_length(value)).alias("r")))
    for turn in range(ROUNDS):
        side, other = "lr"[turn % 2], "rl"[turn % 2]
        states = F.transform(states, _round(side, other, key, turn, lambda part, digest: F.when(part == "", "").otherwise(shift(part, digest))))
    return F.element_at(F.transform(states, lambda s: F.concat(s["l"], s["r"])), 1)


def _check_sum(digits: Column) -> Column:
    """Sum of a card number's digits without the last, every second from the right doubled, modulo 10."""
    turned = F.split(F.reverse(digits), "")
    worth = F.transform(turned, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10


def _card(value: Column, key: str) -> Column:
    """Permute all digits between the first, which stays, and the last, which is set so that the check sum stays right."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.substring(digits, F.lit(2), F.char_length(digits) - 2)
    return F.element_at(
        F.transform(
            F.array(F.struct(permute_text(body, key).alias("new"), body.alias("old"))),
            lambda s: _in_format(value, F.concat(F.substring(digits, 1, 1), s["new"], F.pmod(F.substring(digits, -1, 1).cast("int") + _check_sum(s["old"]) - _check_sum(s["new"]), F.lit(10)).cast("string"))),
        ),
        1,
    )


def _in_format(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced by those of `digits`, in order."""
    step = lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next")))
    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step)["text"]


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    return F.element_at(
        F.transform(F.array(permute_number(number, (1 << 16, 1 << 16), key)), lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])), 1
    )


def _social(value: Column, key: str) -> Column:
    """Permute the numbers that can be issued: 898 areas, 99 groups and 9999 serials."""
    area, group, serial = (F.substring(value, at, size).cast("long") for at, size in ((1, 3), (5, 2), (8, 4)))
    place = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1
    padded = lambda number, size: F.lpad(number.cast("string"), size, "0")

    def written(n: Column) -> Column:
        new_area = F.floor(n / (99 * 9999)) + 1
        new_area = new_area + F.when(new_area >= 666, 1).otherwise(0)
        return F.concat_ws("-", padded(new_area, 3), padded(F.floor(n / 9999) % 99 + 1, 2), padded(n % 9999 + 1, 4))

    return F.element_at(F.transform(F.array(permute_number(place, (898 * 99, 9999), key)), written), 1)


def _day(value: Column) -> Column:
    """The date that a text found by DATE names, or NULL where no calendar has it."""
    day_first = F.concat_ws("-", value.substr(7, 4), value.substr(4, 2), value.substr(1, 2))
    return F.try_to_date(F.when(value.substr(5, 1) == "-", value).otherwise(day_first), "yyyy-MM-dd")


def _date(value: Column, key: str) -> Column:
    year_first, day = value.substr(5, 1) == "-", _day(value)
    moved = F.date_add(F.lit(_FIRST_DAY).cast("date"), permute_number(F.datediff(day, F.lit(_FIRST_DAY).cast("date")).cast("long"), _DAY_FACTORS, key).cast("int"))
    point = value.substr(3, 1)
    day_first = F.concat(F.date_format(moved, "dd"), point, F.date_format(moved, "MM"), point, F.date_format(moved, "yyyy"))
    return F.when(year_first, F.date_format(moved, "yyyy-MM-dd")).otherwise(day_first)


def _is_a(value: Column, pattern: str) -> Column:
    """Whether the whole value fits a part of PATTERN, whose groups are numbered anew."""
    return value.rlike("^(?:" + pattern.replace(r"\2", r"\1").replace(r"\3", r"\1") + ")$")


def is_valid(value: Column) -> Column:
    """Whether a value found by PATTERN is what it looks like: a card has the right check digit, a date is in the calendar."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    checked = (_check_sum(F.substring(digits, F.lit(1), F.char_length(digits) - 1)) + F.substring(digits, -1, 1).cast("int")) % 10 == 0
    return F.when(_is_a(value, DATE), _day(value).isNotNull()).when(_is_a(value, CARD), checked).otherwise(True)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one valid value found by PATTERN."""
    name = F.substring_index(value, "@", 1)
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.char_length(country) + 1, F.char_length(value))
    return (
        F.when(value.contains("@"), F.concat(permute_text(name, key), F.substring(value, F.char_length(name) + 1, F.char_length(value))))
        .when(_is_a(value, ADDRESS), _address(value, key))
        .when(_is_a(value, DATE), _date(value, key))
        .when(_is_a(value, CARD), _card(value, key))
        .when(_is_a(value, SOCIAL), _social(value, key))
        .when(value.rlike(r"^[0-9A-Fa-f]{32,}$"), F.when(value == F.upper(value), F.upper(permute_text(F.lower(value), key, _shifted_hex))).otherwise(permute_text(F.lower(value), key, _shifted_hex)))
        .otherwise(F.concat(country, permute_text(rest, key)))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, dates, card, social security and phone numbers, and secret keys in the text.

    Adds n_replaced, the number of values replaced; a column of this name is overwritten. All other characters stay as they are. NULL texts stay NULL, with
    0. Of e-mail addresses the domain stays, of phone numbers the country code, of cards the first digit. Numbers in other
    formats, cards with a wrong check digit and dates that no calendar has stay.
    """
    if not key:
        raise ValueError("a key is needed")
    text = docs[text_col]
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    between = F.split(text, PATTERN, -1)
    names = F.transform(found, lambda v: F.when(is_valid(v), pseudonym(v, key)).otherwise(v))
    built = F.array_join(F.flatten(F.zip_with(between, names, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    count = F.when(text.isNotNull(), F.size(F.filter(found, is_valid))).otherwise(0)
    return docs.withColumns({"n_replaced": count}).withColumn(text_col, F.when(F.col("n_replaced") > 0, built).otherwise(text))
