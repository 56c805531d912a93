"""Replace personal data by keyed pseudonyms of the same format.

A validated number or date is permuted within its format by a Feistel network
under a secret key: a card number becomes another valid card number, a date
another date. Equal values get equal pseudonyms, so that documents stay linked,
and whoever holds the key could undo them. Everything is a column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_SETTING = "geotrail.pseudonym.key"

# Grouped numbers of 10 digits, and international ones with a plus sign.
LOCAL = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
# Country codes, of which each is no other's beginning.
COUNTRY = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Kinds in the order in which they are tried at a place of the text.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "date": r"(?<![\w-])(?:\d{4}-\d{2}-\d{2}(?=T\d|(?![\w-]))|(?<!\d[./])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}(?=T\d|(?![\w-]|[./]\d)))",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
# A phone number ends where another kind or a card number begins.
_OTHER = "|".join([*PATTERNS.values(), r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}"])
PATTERNS["phone"] = rf"(?<!\w)(?:{LOCAL}|\+\d(?:(?:[ ./-]{{1,3}}(?!{_OTHER}))?\(?\d\)?){{7,14}})(?!\w)"
# A run of groups of digits, up to where another kind begins; card numbers are looked for within.
PATTERNS["card"] = rf"(?<!\w)(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{'|'.join(PATTERNS.values())})\d++(?!\w))*+"
CARD_DIGITS = (13, 19)
# Digit groups whose replacements are joined at a time, so that long runs are not copied for each.
JOINED = 200
ANY = "|".join(PATTERNS.values())
# The Gregorian calendar repeats after 400 years, which have 773 * 189 days.
FIRST_DAY, DAYS = "1700-01-01", (773, 189)


def permuted(left: Column, a: Column, right: Column, b: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs ``left < a``, ``right < b``.

    Each round adds a keyed hash of one half to the other, modulo its size.
    """

    def hashed(value: Column, i: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i, a, b, value), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), size)

    def turn(acc: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(acc["l"] + hashed(acc["r"], i, a), a)).otherwise(acc["l"]).alias("l"),
            F.when(even, acc["r"]).otherwise(F.pmod(acc["r"] + hashed(acc["l"], i, b), b)).alias("r"),
        )

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    pair = permuted(F.substring(digits, F.lit(1), half), size(half), F.substring(digits, half + 1, rest), size(rest), key, kind)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))[0]


def luhn_sum(digits: Column, double_last: bool) -> Column:
    """Sum of digits of which every second one from the right is doubled."""
    each = F.split(F.reverse(digits), "(?<=.)(?=.)")
    first = 0 if double_last else 1

    def worth(d: Column, i: Column) -> Column:
        n = d.cast("int")
        return F.when(i % 2 == first, n * 2 - F.when(n > 4, 9).otherwise(0)).otherwise(n)

    return F.aggregate(F.transform(each, worth), F.lit(0), lambda acc, n: acc + n)


def refilled(old: Column, digits: Column) -> Column:
    """``old`` with its digits replaced, in order, and all else in its place."""

    def step(acc: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct(
            (acc["used"] + digit.cast("int")).alias("used"),
            F.concat(acc["out"], F.when(digit, F.substring(digits, acc["used"] + 1, F.lit(1))).otherwise(char)).alias("out"),
        )

    return F.aggregate(F.split(old, "(?<=.)(?=.)"), F.struct(F.lit(0).alias("used"), F.lit("").alias("out")), step, lambda acc: acc["out"])


def renumbered(card: Column, key: str) -> Column:
    """Another card number with a valid check digit."""
    digits = F.regexp_replace(card, "[^0-9]", "")
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    checked = F.transform(F.array(body), lambda d: F.concat(d, F.pmod(-luhn_sum(d, True), F.lit(10)).cast("string")))[0]
    return refilled(card, checked)


def cards_replaced(run: Column, key: str) -> Column:
    """``new`` and ``times``: a run of digit groups with its card numbers replaced.

    Dates of expiry, security codes and other numbers may stand before or behind
    a card number, so the longest valid number is taken from each group on.
    """

    def valid(part: Column) -> Column:
        digits = F.regexp_replace(part, "[^0-9]", "")
        return F.length(digits).between(*CARD_DIGITS) & (luhn_sum(digits, False) % 10 == 0)

    def step(groups: Column, acc: Column, i: Column) -> Column:
        ends = F.sequence(F.least(F.size(groups) - i, F.lit(CARD_DIGITS[1])), F.lit(1), F.lit(-1))
        parts = F.transform(ends, lambda n: F.struct(n.alias("n"), F.array_join(F.slice(groups, i + 1, n), "").alias("part")))
        card = F.get(F.filter(parts, lambda p: valid(p["part"])), F.lit(0))
        taken = lambda c: F.struct(
            F.concat(acc["new"], F.when(c.isNotNull(), renumbered(c["part"], key)).otherwise(groups[i])).alias("new"),
            (acc["times"] + c.isNotNull().cast("int")).alias("times"),
            (i + F.coalesce(c["n"], F.lit(1))).alias("next"),
        )
        return F.when(i < acc["next"], acc).otherwise(F.transform(F.array(card), taken)[0])

    def joined(groups: Column, acc: Column, first: Column) -> Column:
        last = F.least(first + JOINED, F.size(groups)) - 1
        start = F.struct(F.lit("").alias("new"), acc["times"].alias("times"), acc["next"].alias("next"))
        part = F.aggregate(F.sequence(first, last), start, lambda inner, i: step(groups, inner, i))
        return F.transform(F.array(part), lambda p: F.struct(F.concat(acc["new"], p["new"]).alias("new"), p["times"].alias("times"), p["next"].alias("next")))[0]

    start = F.struct(F.lit("").alias("new"), F.lit(0).alias("times"), F.lit(0).alias("next"))
    replaced = lambda groups: F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1, F.lit(JOINED)), start, lambda acc, i: joined(groups, acc, i))
    return F.transform(F.array(F.regexp_extract_all(run, F.lit("[ -]?[0-9]+"), F.lit(0))), replaced)[0]


def redated(value: Column, key: str) -> Column:
    """Another date in the same order and form; null for an impossible one.

    The day comes before the month where both readings are possible.
    """
    parts = F.split(value, "[./-]")
    two = lambda n: F.lpad(n.cast("string"), 2, "0")
    read = lambda *order: F.try_to_date(F.concat_ws("-", parts[order[0]], *(two(parts[i]) for i in order[1:])), "yyyy-MM-dd")
    year_first = F.length(parts[0]) == 4
    day_first = F.when(~year_first, read(2, 1, 0))
    date = F.when(year_first, read(0, 1, 2)).otherwise(F.coalesce(day_first, read(2, 0, 1)))
    day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
    a, b = DAYS
    pair = permuted(F.floor(day / b), F.lit(a), day % b, F.lit(b), key, "date")
    short = value.rlike(r"^\d[./-]|[./-]\d[./-]")
    sign = F.regexp_extract(value, "[./-]", 0)

    def written(new: Column) -> Column:
        d, m = (F.when(short, n.cast("string")).otherwise(two(n)) for n in (F.dayofmonth(new), F.month(new)))
        year = F.year(new).cast("string")
        return F.when(year_first, new.cast("string")).when(day_first.isNotNull(), F.concat(d, sign, m, sign, year)).otherwise(F.concat(m, sign, d, sign, year))

    moved = F.transform(F.array(pair), lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * b + p["r"]).cast("int")))
    return F.when(day.between(0, a * b - 1), F.transform(moved, written)[0])


def pseudonym(value: Column, key: str) -> Column:
    """``kind``, ``new`` and ``times`` for a match of ``ANY``; ``new`` is null if it fails validation."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.transform(F.split(value, r"\."), lambda o: F.try_to_number(F.lpad(o, 3, "0"), F.lit("000")).cast("int"))
    pair = permuted(octets[0] * 256 + octets[1], F.lit(65536), octets[2] * 256 + octets[3], F.lit(65536), key, "ip")
    quad = lambda p: F.concat_ws(".", *(x for half in ("l", "r") for x in (F.floor(p[half] / 256), p[half] % 256)))
    local = F.greatest(F.length(digits) - F.length(F.regexp_extract(value, COUNTRY, 1)), F.lit(0))
    new = {
        "email": F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@example.org")),
        "ip": F.when(F.array_max(octets) < 256, F.transform(F.array(pair), quad)[0]),
        "date": redated(value, key),
        "phone": refilled(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - local), permuted_digits(F.right(digits, local), key, "phone"))),
        "social": refilled(value, permuted_digits(digits, key, "social")),
    }
    made = {kind: F.struct(F.lit(kind).alias("kind"), n.alias("new"), F.lit(1).alias("times")) for kind, n in new.items()}
    made["card"] = F.transform(F.array(cards_replaced(value, key)), lambda c: F.struct(F.lit("card").alias("kind"), F.when(c["times"] > 0, c["new"]).alias("new"), c["times"].alias("times")))[0]
    first, *rest = ((value.rlike(f"^(?:{PATTERNS[kind]})$"), m) for kind, m in made.items())
    return reduce(lambda case, c: case.when(*c), rest, F.when(*first))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``replaced``: their kinds.

    Numbers that fail their check digit, addresses with a part over 255 and
    impossible dates are no personal data and stay. Null texts stay null and
    have no kinds. A column of ``docs`` named ``replaced`` is overwritten.
    """
    text = F.col("text").cast("string")
    hit = text.rlike("[0-9@]") & text.rlike(ANY)
    none = F.array().cast("array<struct<old:string,made:struct<kind:string,new:string,times:int>>>")
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("made")))
    df = docs.drop("replaced").withColumn("_found", F.when(hit, found).otherwise(none))
    filled = F.zip_with(F.split(text, ANY, -1), "_found", lambda gap, f: F.concat(gap, F.coalesce(f["made"]["new"], f["old"], F.lit(""))))
    kinds = F.flatten(F.transform("_found", lambda f: F.array_repeat(f["made"]["kind"], F.when(f["made"]["new"].isNotNull(), f["made"]["times"]).otherwise(0))))
    return df.withColumns({"text": F.when(F.size("_found") > 0, F.array_join(filled, "")).otherwise(text), "replaced": kinds}).drop("_found")


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms, and how many of each kind they got.

    The key comes from the session setting ``geotrail.pseudonym.key``; without
    one the pseudonyms are still consistent, but anyone can undo them.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = pseudonymise(docs, spark.conf.get(KEY_SETTING, ""))
    number = lambda kind: F.size(F.filter("replaced", lambda k: k == kind)).cast("bigint")
    return found.select("doc_id", "text", *(number(kind).alias(f"n_{kind}") for kind in PATTERNS))
