"""Pseudonyms for personal data that keep its format.

Card numbers, telephone numbers, social security numbers, IPv4 addresses and dates are validated and
then permuted by a keyed Feistel network within the values of their own format, so equal values stay
equal in all documents, different ones stay different, and whoever holds the key can turn them back.
Only the digits count: a number that is grouped in another way gets the same new digits, in its own
grouping. A new card number has a valid check digit, a new date exists, and everything around a value
stays as it was. The name in an e-mail address has no numeric format; it becomes a keyed digest.

Telephone numbers without a country code are found in the North American grouping, social security
numbers only with separators, and dates only in digits with a year of four.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

#: A name is tried only where its run of characters begins, and nothing is tried twice, so the time
#: grows with the length of a text whatever it holds.
_SIGNS = r"[._%+-]*+"
_EMAIL = (
    rf"(?:\G|(?<![A-Za-z0-9._%+-])){_SIGNS}[A-Za-z0-9][A-Za-z0-9._%+-]*+"
    r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_CARD = (
    r"(?<![0-9])(?:[2-6][0-9]{12,18}"
    r"|[2-6][0-9]{3}(?:[ .-][0-9]{4}){3}(?:[ .-]?[0-9]{1,3})?"
    r"|3[0-9]{3}[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])"
)
_PHONE = (
    r"\+1[ .-]?(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-]?[2-9][0-9]{2}[ .-]?[0-9]{4}(?![0-9])"
    r"|(?<![0-9+])(?<![0-9][.-])(?:1[ .-])?(?:\([2-9][0-9]{2}\)[ .-]?|[2-9][0-9]{2}[ .-])"
    r"[2-9][0-9]{2}[ .-][0-9]{4}(?![0-9])"
)
#: Country code with an optional (0), which is not dialled from abroad.
_ABROAD = (
    r"\+(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
    r"[ .-]?(?:\(0\)[ .-]?)?"
)
_PHONE_ABROAD = _ABROAD + r"\(?[0-9]{1,5}\)?(?:[ ./-]?[0-9]{2,5}){1,5}(?![0-9])"
_SOCIAL = r"(?<![0-9])(?<![0-9][.-])(?!000|666|9)[0-9]{3}([ .-])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])"
_IP = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9])"
_YEAR, _PART = r"(?:1[89]|2[01])[0-9]{2}", r"[0-3]?[0-9]"
_DATE = "|".join(
    rf"(?<![0-9{s}])(?:{_YEAR}[{s}]{_PART}[{s}]{_PART}|{_PART}[{s}]{_PART}[{s}]{_YEAR})(?![0-9]|[{s}][0-9])"
    for s in ("/", ".", "-")
)
PATTERN = "|".join([_EMAIL, _SOCIAL, _PHONE, _PHONE_ABROAD, _IP, _DATE, _CARD])

#: The calendar repeats after 400 years; their days are 189 * 773.
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)
#: Most permutations in search of a date of the same half; far fewer than one date in 10^12 needs more.
_STEPS = 64


def permuted(
    value: Column, low: int | Column, high: int | Column, key: str, kind: str | Column
) -> Column:
    """Keyed permutation of the whole numbers from 0 to ``low * high - 1``.

    The number is cut into value % low and value / low; in turn, each part is shifted by a keyed
    hash of the other, within its own range.
    """

    def step(state, i):
        range_ = F.when(i % 2 == 0, F.lit(low)).otherwise(F.lit(high)).cast("long")
        secret = F.concat_ws("|", F.lit(key), F.lit(kind), i, state["y"])
        shift = F.conv(F.substring(F.sha2(secret, 256), 1, 12), 16, 10).cast("long")
        moved = (state["x"] + shift) % range_
        return F.struct(state["y"].alias("x"), moved.alias("y"))

    value = value.cast("long")
    part = F.call_function("div", value, F.lit(low).cast("long"))
    start = F.struct((value % low).cast("long").alias("x"), part.alias("y"))
    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(rounds, start, step, lambda s: s["x"] + s["y"] * low)


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _digits(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _bare(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _regrouped(digits: Column, found: Column) -> Column:
    """``digits`` in the places of the digits of ``found``."""
    between = F.split(found, "[0-9]", -1)
    return F.array_join(
        F.transform(between, lambda b, i: F.concat(b, F.substring(digits, i + 1, F.lit(1)))), ""
    )


def _card(found: Column, key: str) -> Column:
    """The first digit and the length stay; the rest is permuted and the check digit computed."""
    result = found
    for length in range(13, 20):
        inner = length - 2
        low, high = 10 ** (inner // 2), 10 ** (inner - inner // 2)
        new = permuted(F.substring(found, 2, inner), low, high, key, f"card{length}")
        body = F.concat(F.substring(found, 1, 1), _digits(new, inner))
        digit = F.array_position(
            F.transform(
                F.sequence(F.lit(0), F.lit(9)),
                lambda d: _luhn(F.concat(body, d.cast("string"))),
            ),
            True,
        )
        checked = F.concat(body, (digit - 1).cast("string"))
        result = F.when(F.length(found) == length, checked).otherwise(result)
    return result


def _phone(digits: Column, key: str) -> Column:
    """North American number: its last ten digits are permuted."""
    area, office, line = (
        F.substring(digits, at, size).cast("long") for at, size in ((-10, 3), (-7, 3), (-4, 4))
    )
    value = (area - 200) + 800 * ((office - 200) * 10_000 + line)
    new = permuted(value, 800, 8_000_000, key, "phone")
    rest = F.floor(new / 800)
    number = F.format_string(
        "%03d%03d%04d", new % 800 + 200, F.floor(rest / 10_000) + 200, rest % 10_000
    )
    return F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), number)


def _phone_abroad(found: Column, key: str) -> Column:
    """The country code and the first digit behind it stay."""
    code = F.regexp_extract(found, "^" + _ABROAD, 0)
    number = F.substring(found, F.length(code) + 1, F.length(found))
    digits = _bare(number)
    size = F.length(digits) - 1
    half = F.floor(size / 2).cast("int")
    ten = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    kind = F.concat(F.lit("phone+"), F.regexp_extract(code, "[0-9]+", 0), F.substring(digits, 1, 1))
    new = permuted(F.substring(digits, F.lit(2), size), ten(half), ten(size - half), key, kind)
    return F.concat(code, _regrouped(F.concat(F.substring(digits, 1, 1), _digits(new, size)), number))


def _social(digits: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serial numbers from 0001."""
    area, group, serial = (
        F.substring(digits, at, size).cast("long") for at, size in ((1, 3), (4, 2), (6, 4))
    )
    area = area - F.when(area > 666, 2).otherwise(1)
    new = permuted((area * 99 + group - 1) * 9999 + serial - 1, 9999, 898 * 99, key, "social")
    rest = F.floor(new / 9999)
    area = F.floor(rest / 99)
    return F.format_string(
        "%03d%02d%04d", area + F.when(area >= 665, 2).otherwise(1), rest % 99 + 1, new % 9999 + 1
    )


def _ip(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("long"))
    value = F.aggregate(octets, F.lit(0).cast("long"), lambda a, o: a * 256 + o)
    new = permuted(value, 1 << 16, 1 << 16, key, "ip")
    shifts = F.array(*[F.lit(s) for s in (24, 16, 8, 0)])
    return F.array_join(
        F.transform(shifts, lambda s: (F.floor(new / F.pow(F.lit(2), s)) % 256).cast("string")), "."
    )


def _date_format(found: Column) -> Column:
    """Order and separator of a date. The day comes before the month unless only the other way
    gives a date."""
    parts = F.split(found, "[./-]")
    mark = F.regexp_extract(found, "[./-]", 0)
    short = F.exists(parts, lambda p: F.length(p) == 1)
    day, month = F.when(short, "d").otherwise("dd"), F.when(short, "M").otherwise("MM")
    year = F.lit("yyyy")
    return (
        F.when(F.length(parts[0]) == 4, F.concat(year, mark, month, mark, day))
        .when(parts[1].cast("int") > 12, F.concat(month, mark, day, mark, year))
        .otherwise(F.concat(day, mark, month, mark, year))
    )


def _date(found: Column, key: str) -> Column:
    """Days up to the 12th stay such days, and later ones stay later, so the new date is read in the
    same order as the old one."""
    first = F.lit(_FIRST_DAY).cast("date")
    written = _date_format(found)
    old = F.try_to_timestamp(found, written).cast("date")
    early = lambda day: F.dayofmonth(F.date_add(first, day.cast("int"))) <= 12

    def step(new, _):
        return F.when(early(new) == (F.dayofmonth(old) <= 12), new).otherwise(
            permuted(new, *_DAYS, key, "date")
        )

    start = permuted(F.datediff(old, first), *_DAYS, key, "date")
    new = F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), start, step)
    return F.call_function("date_format", F.date_add(first, new.cast("int")), written)


def _email(found: Column, key: str) -> Column:
    signs = F.regexp_extract(found, "^" + _SIGNS, 0)
    address = F.lower(F.substring(found, F.length(signs) + 1, F.length(found)))
    name = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), address), 256)
    return F.concat(signs, F.lit("user-"), F.substring(name, 1, 16), F.lit("@example.com"))


def kind_of(found: Column) -> Column:
    """Kind of a text found by ``PATTERN``, or null if it isn't valid personal data."""
    size = F.length(_bare(found))
    date = F.try_to_timestamp(found, _date_format(found)).isNotNull()
    return (
        F.when(F.contains(found, F.lit("@")), "email")
        .when(found.startswith("+1"), "phone")
        .when(found.startswith("+"), F.when(size.between(8, 15), "phone_abroad"))
        .when(found.rlike(r"^[0-9]+(\.[0-9]+){3}$") & (size < 13), "ip")
        .when(size <= 8, F.when(date, "date"))
        .when(size == 9, "social")
        .when(size <= 11, "phone")
        .when(_luhn(_bare(found)), "card")
    )


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, plus ``n_private``, the number found.

    Numbers that fail their check and dates that don't exist stay as they are. Null and empty texts
    stay so and count 0. A column that is already named ``n_private`` is replaced.
    """
    docs = docs.drop("n_private")
    found = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    marked = docs.withColumn(
        "_found",
        F.coalesce(found, F.array().cast("array<string>")),
    ).withColumn(
        "_found", F.transform("_found", lambda m: F.struct(m.alias("text"), kind_of(m).alias("kind")))
    )

    def new(m):
        text, kind = m["text"], m["kind"]
        return (
            F.when(kind == "email", _email(text, key))
            .when(kind == "phone", _regrouped(_phone(_bare(text), key), text))
            .when(kind == "phone_abroad", _phone_abroad(text, key))
            .when(kind == "social", _regrouped(_social(_bare(text), key), text))
            .when(kind == "ip", _ip(text, key))
            .when(kind == "date", _date(text, key))
            .when(kind == "card", _regrouped(_card(_bare(text), key), text))
            .otherwise(text)
        )

    count = F.size(F.filter("_found", lambda m: m["kind"].isNotNull()))
    between = F.split("text", PATTERN, -1)
    joined = F.array_join(
        F.zip_with(
            between, F.transform("_found", new), lambda b, m: F.concat(b, F.coalesce(m, F.lit("")))
        ),
        "",
    )
    return (
        marked.withColumn("n_private", count)
        .withColumn("text", F.when(F.col("n_private") > 0, joined).otherwise(F.col("text")))
        .drop("_found")
    )
