"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A Feistel network permutes the values of a format under a key: equal values
get equal pseudonyms in every document, different values different ones, and
a pseudonym passes the same validation as the original.  Everything runs as
SQL expressions inside the scan's stage; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY = "change-me"

#: Candidate values: e-mail address, IPv4 address, ISO date, telephone number (+1), groups of digits that may hold card numbers.
EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])"
PHONE = r"\+1[ -]?\(?\d{3}\)?[ -]?\d{3}-?\d{4}(?!\w)"
GROUPS = rf"(?<!\w)(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{EMAIL}|{IP}|{DATE})\d++(?!\w))*+"
CANDIDATE = "|".join((EMAIL, IP, DATE, PHONE, GROUPS))

#: The lengths of card numbers, longest first, and the usual ways to write them.
CARD_LENGTHS = range(19, 12, -1)
USUAL_CARD = r"^[ -]?(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5})$"

#: Four centuries of the calendar have 146,097 = 189 * 773 days, then it repeats.
FIRST_DAY, DAY_SIDES = "1800-01-01", (189, 773)


def feistel(number: Column, left: Column | int, right: Column | int, kind: str, key: str) -> Column:
    """Permute the numbers from 0 to ``left * right - 1``.

    Each round adds a keyed hash of one half to the other, modulo that half's
    size, which any later reader with the key can subtract again.
    """
    left, right = (F.lit(side).cast("bigint") if isinstance(side, int) else side for side in (left, right))

    def keyed(step: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def turn(halves: Column, step: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(step % 2 == 0, F.struct(((a + keyed(step, b)) % left).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + keyed(step, a)) % right).alias("b")))

    start = F.struct(((number - number % right) / right).cast("bigint").alias("a"), (number % right).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: h["a"] * right + h["b"])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _into(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order."""
    def put(state: Column, char: Column) -> Column:
        is_digit = char.rlike("[0-9]")
        return F.struct(F.concat(state["text"], F.when(is_digit, F.substring(digits, state["at"], F.lit(1))).otherwise(char)).alias("text"),
                        (state["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put, lambda s: s["text"])


def _check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` pass the Luhn check."""
    return F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")),
                    lambda d: F.call_function("luhn_check", F.concat(payload, d)))[0]


def _cards(groups: Column) -> Column:
    """The card numbers in a run of digit groups, each with the text since the one before (``skipped, card``).

    Every stretch of whole groups that passes the Luhn check counts.  Of
    stretches that overlap, one written like a card goes first (the shorter
    one if a security code may follow), then the leftmost, then the longest:
    other numbers beside a card can pass with it by chance.
    """
    # One row per length: the stretch of that many digits from each group on, or an empty string.
    stretches = F.array(*(F.regexp_extract_all(groups, F.lit(rf"(?:^|(?=[ -]))(?=((?:[ -]?\d){{{n}}}(?!\d))?)"), F.lit(1))
                          for n in CARD_LENGTHS))
    valid = _let(stretches, lambda rows: F.transform(rows[0], lambda _, at: F.filter(
        F.transform(rows, lambda row: row[at]), lambda s: F.call_function("luhn_check", _digits(s)))))

    def width(stretch: Column) -> Column:
        return F.size(F.regexp_extract_all(stretch, F.lit(r"\d+"), F.lit(0)))

    def first_choices(valid: Column) -> Column:
        """The card that may start at each group: one written like a card, or one that leaves those after it whole."""
        usual = F.transform(valid, lambda s: F.try_element_at(F.filter(s, lambda x: x.rlike(USUAL_CARD)), F.lit(-1)))
        return _let(usual, lambda usual: F.transform(valid, lambda s, at: F.coalesce(usual[at], F.get(F.filter(
            s, lambda x: ~F.exists(F.sequence(at + 1, at + width(x) - 1), lambda later: usual[later].isNotNull())), F.lit(0)))))

    def in_turn(cards: Column, parts: Column) -> Column:
        def add(state: Column, end: Column, card: Column) -> Column:
            inside = F.transform(F.sequence(state["next"], end - 1), lambda at: parts[at])
            skipped = F.when(state["next"] < end, F.array_join(inside, "")).otherwise("")
            return F.concat(state["found"], F.array(F.struct(skipped.alias("skipped"), card.alias("card"))))

        def step(state: Column, at: Column) -> Column:
            card = cards[at]
            return F.when((at < state["next"]) | card.isNull(), state).otherwise(
                F.struct((at + width(card)).alias("next"), add(state, at, card).alias("found")))

        start = F.struct(F.lit(0).alias("next"), F.from_json(F.lit("[]"), "array<struct<skipped:string,card:string>>").alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1), start, step,
                           lambda state: add(state, F.size(parts), F.lit(None).cast("string")))

    return _let(_let(valid, first_choices), lambda cards: _let(
        F.regexp_extract_all(groups, F.lit(r"[ -]?\d+"), F.lit(0)), lambda parts: in_turn(cards, parts)))


def _card(value: Column, key: str) -> Column:
    """The pseudonym of a card number."""
    digits = _digits(value)
    length = F.length(digits)
    payload = F.substring(digits, F.lit(1), length - 1)
    half = F.floor((length - 1) / 2)
    sides = [F.rpad(F.lit("1"), n.cast("int") + 1, F.lit("0")).cast("bigint") for n in (half, length - 1 - half)]
    new_payload = F.lpad(feistel(payload.cast("bigint"), *sides, "card", key).cast("string"), length - 1, F.lit("0"))
    return _into(value, _let(new_payload, lambda p: F.concat(p, _check_digit(p))))


def _phone(value: Column, key: str) -> Column:
    """The pseudonym of a telephone number.

    Area codes and exchanges in use start with 2 to 9.  Either part stays on
    its side of that border, so numbers in use map to such numbers, and all
    others to others.
    """
    digits = _digits(value)
    area, line = F.substring(digits, 2, 3).cast("bigint"), F.substring(digits, 5, 7).cast("bigint")
    first_area, areas = (F.when(area < 200, low).otherwise(high).cast("bigint") for low, high in ((0, 200), (200, 800)))
    first_line, lines = (F.when(line < 2_000_000, low).otherwise(high).cast("bigint")
                         for low, high in ((0, 2_000_000), (2_000_000, 8_000_000)))
    number = feistel((area - first_area) * lines + line - first_line, areas, lines, "phone", key)
    return _into(value, _let(number, lambda n: F.concat(
        F.lit("1"), F.lpad((F.floor(n / lines) + first_area).cast("string"), 3, "0"),
        F.lpad((n % lines + first_line).cast("string"), 7, "0"))))


def pseudonym(value: Column, key: str) -> Column:
    """One candidate with its values replaced, and their number (``text, n``); values that fail their format's validation stay."""

    octets = F.transform(F.split(value, r"\."), lambda part: part.cast("bigint"))
    packed = feistel(F.aggregate(octets, F.lit(0).cast("bigint"), lambda total, part: total * 256 + part), 65536, 65536, "ip", key)
    ip = _let(packed, lambda p: F.concat_ws(
        ".", *(F.shiftright(p, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0))))

    day = F.try_to_date(value, "yyyy-MM-dd")
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("bigint")
    date = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(number, *DAY_SIDES, "date", key).cast("int")), "yyyy-MM-dd")

    # The 48 bits of an address are hashed first, then permuted like a number; letter case makes no difference.
    name = F.conv(F.substring(F.sha2(F.lower(value), 256), 1, 12), 16, 10).cast("bigint")
    email = F.concat(F.lit("u"), F.lpad(F.lower(F.hex(feistel(name, 1 << 24, 1 << 24, "email", key))), 12, "0"), F.lit("@example.com"))

    single = (F.when(value.contains("@"), email)
              .when(value.rlike(f"^(?:{IP})$"), F.when(F.forall(octets, lambda part: part <= 255), ip).otherwise(value))
              .when(value.rlike(f"^(?:{DATE})$"), F.when(number.between(0, 146_096), date).otherwise(value))
              .when(value.startswith("+"), _phone(value, key)))
    cards = _let(_cards(value), lambda found: F.struct(
        F.array_join(F.transform(found, lambda c: F.concat(c["skipped"], F.when(c["card"].isNull(), "").otherwise(_card(c["card"], key)))), "").alias("text"),
        (F.size(found) - 1).alias("n")))
    return _let(single, lambda new: F.when(new.isNull(), cards).otherwise(F.struct(new.alias("text"), (new != value).cast("int").alias("n"))))


def pseudonymise(docs: DataFrame, key: str = KEY) -> DataFrame:
    """``doc_id, text, n_replaced`` for every row of ``docs``, whole texts treated.

    Null texts stay null and empty ones empty, repeated rows get equal
    results, other columns are ignored, and an empty table gives no rows.
    """
    # A cheap test first: most texts hold neither an at sign nor seven digits close together.
    some = F.col("text").rlike(r"@|\d(?:[ ().-]{0,2}\d){6}|\d\.\d{1,3}\.\d{1,3}\.\d")
    found = docs.select("doc_id", "text", F.when(some, F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("found"))
    new = found.withColumn("new", F.transform("found", lambda value: pseudonym(value, key)))
    parts = F.zip_with(F.split("text", CANDIDATE, -1), "new", lambda a, b: F.concat(a, F.coalesce(b["text"], F.lit(""))))
    changed = F.aggregate("new", F.lit(0), lambda total, b: total + b["n"])
    return new.select("doc_id", F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text"),
                      F.when(F.size("found") > 0, changed).otherwise(0).alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal values replaced."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"))
