"""Replaces personal data in texts by pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IPv4 addresses and
dates are checked first, then exchanged for another valid value of the same
kind by a keyed Feistel permutation. It maps different values to different
ones and equal values to equal ones in every document, so links between
documents stay. E-mail addresses and secrets have no numeric format; they
become keyed digests. Numbers that fail their check, such as an order number
as long as a card number, are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_DAYS = (17, 4_297)  # their product is the number of days from 1900-01-01 to 2099-12-31
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"""(?<![A-Za-z0-9_/+-])(?=[A-Za-z0-9_/+-]{12})(?<=\b(?i:token|secret|password|passwd|api_key|apikey|access_key)["']?\s{0,2}[:=]\s{0,2}["']?)[A-Za-z0-9_/+-]++=*+""",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    "ssn": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "phone": r"(?<![\d(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|(?<!\d)\+\d{2,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
# Most characters can't begin a number, so they are tested against two patterns only.
_NUMBERS = "|".join(f"(?:{p})" for kind, p in PATTERNS.items() if kind not in ("email", "secret"))
_ANY = f"{PATTERNS['email']}|{PATTERNS['secret']}|(?=[\\d+(])(?:{_NUMBERS})"


def permute(value: Column, left_size: int | Column, right_size: int | Column, key: str, kind: str) -> Column:
    """Maps the numbers below ``left_size * right_size`` one to one onto themselves.

    Each round adds a keyed hash of one half to the other, modulo that half's size.
    """
    left_size, right_size = (s if isinstance(s, Column) else F.lit(s).cast("long") for s in (left_size, right_size))

    def add(halves: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), halves["b"].cast("string")), 256)
        number = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        size = F.when(turn % 2 == 1, left_size).otherwise(right_size)
        return F.struct(halves["b"].alias("a"), ((halves["a"] + number) % size).alias("b"))

    halves = F.struct(((value - value % right_size) / right_size).cast("long").alias("a"), (value % right_size).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, add, lambda h: h["a"] * right_size + h["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _other_digits(digits: Column, key: str, kind: str) -> Column:
    """A number of up to 18 digits permuted among those with as many digits."""
    count = F.length(digits)
    half = F.floor(count / 2)
    sizes = [F.rpad(F.lit("1"), n.cast("int") + 1, "0").cast("long") for n in (count - half, half)]
    return F.lpad(permute(digits.cast("long"), *sizes, key, kind).cast("string"), count.cast("int"), "0")


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits exchanged for ``digits``, in order."""
    characters = F.transform(
        F.sequence(F.lit(1), F.length(value)),
        lambda i: F.when(F.substr(value, i, F.lit(1)).rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), i))), F.lit(1)))
        .otherwise(F.substr(value, i, F.lit(1))))
    return F.array_join(characters, "")


def _passes(digits: Column) -> Column:
    """Whether the Luhn check, which guards card numbers against typing errors, holds."""
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: str) -> Column:
    """Another card number; its last digit makes it pass the check that real ones pass."""
    digits = _digits(value)
    body = _other_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), _passes)
    return F.when(_passes(digits), _in_format(value, F.element_at(checked, 1))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Eight of the last nine digits change. The country code stays, and so do the first digits of area and exchange, which can't be any."""
    digits = _digits(value)
    kept, exchange = F.greatest(F.length(digits) - 9, F.lit(0)), F.length(digits) - 6
    area = F.substr(digits, kept + 1, exchange - kept - 1)
    other = _other_digits(F.concat(area, F.substr(digits, exchange + 1, F.lit(6))), key, "phone")
    return _in_format(value, F.concat(
        F.substr(digits, F.lit(1), kept), F.substr(other, F.lit(1), F.length(area)), F.substr(digits, exchange, F.lit(1)), F.substr(other, F.length(area) + 1, F.lit(6))))


def _ssn(value: Column, key: str) -> Column:
    """Another number that can be assigned: its area is none of 000, 666 and 900 to 999, and no part is zero."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    rest = 99 * 9_999
    other = permute((area - 1 - (area > 666).cast("long")) * rest + (group - 1) * 9_999 + serial - 1, 898, rest, key, "ssn")
    index = F.floor(other / rest)
    parts = [(index + 1 + (index >= 665).cast("long"), 3), (F.floor(other % rest / 9_999) + 1, 2), (other % 9_999 + 1, 4)]
    return F.concat_ws("-", *[F.lpad(number.cast("string"), width, "0") for number, width in parts])


def _ip(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda total, octet: total * 256 + octet.cast("long"))
    other = F.lpad(F.hex(permute(number, 1 << 16, 1 << 16, key, "ip")), 8, "0")
    return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(7), F.lit(2)), lambda i: F.conv(F.substr(other, i, F.lit(2)), 16, 10)), ".")


def _date(value: Column, key: str) -> Column:
    """Another day of 1900 to 2099; days that no calendar has stay."""
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date")).cast("long")
    return F.coalesce(F.date_add(F.lit("1900-01-01").cast("date"), permute(day, *_DAYS, key, "date").cast("int")).cast("string"), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches one of ``PATTERNS``; other values stay."""
    def digest(kind: str) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), value), 256)

    def full(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    return (F.when(full("email"), F.concat(F.lit("user-"), F.substring(digest("email"), 1, 16), F.lit("@example.com")))
            .when(full("ip"), _ip(value, key))
            .when(full("date"), _date(value, key))
            .when(full("ssn"), _ssn(value, key))
            .when(full("phone"), _phone(value, key))
            .when(full("card"), _card(value, key))
            .otherwise(F.substr(F.repeat(digest("secret"), F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns and all rows stay. NULL texts stay NULL."""
    text = F.col("text").cast("string")
    found = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    between = F.split(text, _ANY, -1)
    new = F.concat(F.transform(found, lambda value: pseudonym(value, key)), F.array(F.lit("")))
    return docs.withColumn("text", F.array_join(F.zip_with(between, new, lambda gap, value: F.concat(gap, value)), ""))
