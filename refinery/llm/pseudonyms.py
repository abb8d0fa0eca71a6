"""Format-preserving pseudonyms for personal data, in built-in Spark functions only.

Card, phone, social-security and network numbers and dates are replaced by a keyed Feistel permutation of their own
format: the result looks like the original kind, is valid where the original was, and equal values get equal
pseudonyms in every document, so they stay linked. Mail addresses have no fixed format to permute; they become a keyed
hash under a reserved domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
_ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_DATE = r"(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
#: Groups of four with one separator throughout; several cards or other numbers of four digits may follow each other.
_FOURS = "|".join(rf"\d{{4}}(?:{gap}\d{{4}}){{3}}(?:{gap}\d{{4}}(?![.-]\d{{1,3}}\b))*(?!\w)(?:{gap}\d{{3}}(?![ .-]?\w))?" for gap in " -")
#: Only groupings that cards have, so that no match reaches into a number beside the card.
_CARD = rf"\d{{13,19}}|{_FOURS}|\d{{4}} \d{{6}} \d{{4,5}}|\d{{4}}-\d{{6}}-\d{{4,5}}"
#: Mail first, so that digits in an address are not taken for a number; no match starts or ends inside a longer one.
PATTERN = rf"{_MAIL}|(?<![\w.])(?:{_ADDRESS}(?!\.?\w)|(?:{_SOCIAL}|{_PHONE}|{_DATE}|{_CARD})(?!\w))"


def permuted(number: Column, high: int | Column, low: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to high * low - 1.

    Its halves live modulo `high` and `low`, so any such range is mapped onto itself without retries.
    """
    high, low = (F.lit(size).cast("long") if isinstance(size, int) else size for size in (high, low))

    def turn(state: Column, step: Column) -> Column:
        even = step % 2 == 0
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), step, high, low, F.when(even, state["low"]).otherwise(state["high"]))
        drawn = F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(even, (state["high"] + drawn % high) % high).otherwise(state["high"]).alias("high"),
            F.when(even, state["low"]).otherwise((state["low"] + drawn % low) % low).alias("low"),
        )

    start = F.struct(F.call_function("div", number, low).alias("high"), (number % low).alias("low"))
    steps = F.sequence(F.lit(0), F.lit(_ROUNDS - 1))
    return F.aggregate(steps, start, turn, lambda state: state["high"] * low + state["low"])


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _refilled(original: Column, digits: Column) -> Column:
    """The original with its digits replaced in order and everything between them kept."""
    pieces = F.regexp_extract_all(original, F.lit(r"\D*\d"), F.lit(0))
    return _let(
        digits,
        lambda new: F.array_join(
            F.transform(pieces, lambda piece, k: F.concat(F.substring(piece, F.lit(1), F.length(piece) - 1), F.substring(new, k + 1, F.lit(1)))), ""
        ),
    )


def luhn_digit(payload: Column) -> Column:
    """The check digit that completes a card number."""
    places = F.sequence(F.lit(1), F.length(payload))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(payload, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(places, F.lit(0), add, lambda total: ((10 - total % 10) % 10).cast("string"))


def _card(match: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        size = F.length(digits) - 1
        payload = F.substring(digits, F.lit(1), size)
        low = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
        high = F.pow(F.lit(10), size - F.floor(size / 2)).cast("long")
        fresh = F.lpad(permuted(payload.cast("long"), high, low, key, "card").cast("string"), size, F.lit("0"))
        renewed = _refilled(match, _let(fresh, lambda new: F.concat(new, luhn_digit(new))))
        return F.when(luhn_digit(payload) == F.substring(digits, -1, 1), renewed).otherwise(match)

    return _let(F.regexp_replace(match, r"\D", ""), renumber)


def _cards(match: Column, key: str) -> Column:
    """Groups of four: every run of 16 digits with a valid check digit is a card, or of 19 where three digits end it."""

    def add(state: Column, group: Column) -> Column:
        groups = F.concat(state["open"], F.array(group))
        size = F.when(F.length(F.regexp_replace(group, r"\D", "")) == 3, 5).otherwise(4)
        before = F.size(groups) - size
        number = F.array_join(F.slice(groups, F.greatest(before, F.lit(0)) + 1, size), "")
        digits = F.regexp_replace(number, r"\D", "")
        valid = (before >= 0) & (luhn_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1))
        done = F.concat(state["done"], F.array_join(F.slice(groups, 1, F.greatest(before, F.lit(0))), ""), _card(number, key))
        return F.struct(
            F.when(valid, done).otherwise(state["done"]).alias("done"),
            F.when(valid, F.array().cast("array<string>")).otherwise(groups).alias("open"),
        )

    start = F.struct(F.lit("").alias("done"), F.array().cast("array<string>").alias("open"))
    groups = F.regexp_extract_all(match, F.lit(r"\D?\d+"), F.lit(0))
    return F.aggregate(groups, start, add, lambda state: F.concat(state["done"], F.array_join(state["open"], "")))


def _phone(match: Column, key: str) -> Column:
    """Country codes stay; the ten digits of the subscriber change."""
    digits = F.regexp_replace(match, r"\D", "")
    fresh = F.lpad(permuted(F.substring(digits, -10, 10).cast("long"), 10**5, 10**5, key, "phone").cast("string"), 10, "0")
    return _refilled(match, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), fresh))


def _social(match: Column, key: str) -> Column:
    """Numbered over the valid areas (1 to 899 without 666), groups and serials only."""
    area, group, serial = (F.split(match, "-")[part].cast("long") for part in range(3))
    number = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1

    def written(new: Column) -> Column:
        area = F.floor(new / (99 * 9999)) + 1
        area = area + (area >= 666).cast("long")
        return F.format_string("%03d-%02d-%04d", area, F.floor(new / 9999) % 99 + 1, new % 9999 + 1)

    return _let(permuted(number, 898 * 99, 9999, key, "social"), written)


def _address(match: Column, key: str) -> Column:
    number = F.aggregate(F.split(match, r"\."), F.lit(0).cast("long"), lambda total, part: total * 256 + part.cast("long"))
    parts = [2**24, 2**16, 2**8, 1]
    return _let(permuted(number, 2**16, 2**16, key, "address"), lambda new: F.concat_ws(".", *(F.floor(new / part) % 256 for part in parts)))


def _date(match: Column, key: str) -> Column:
    """Days from 1901 to 2096, which are 49 spans of four years with 1461 days each; others stay."""
    first = F.lit("1901-01-01").cast("date")
    day = F.datediff(match.try_cast("date"), first).cast("long")
    fresh = F.date_add(first, permuted(day, 49, 1461, key, "date").cast("int")).cast("string")
    return F.when(day.between(0, 49 * 1461 - 1), fresh).otherwise(match)


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of PATTERN; numbers and dates that are not valid stay as they are."""
    mail = F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(f"{key}|mail|"), F.lower(match)), 256), 1, 16), F.lit("@example.invalid"))
    return (
        F.when(match.contains("@"), mail)
        .when(match.rlike(f"^{_ADDRESS}$"), _address(match, key))
        .when(match.rlike(f"^{_SOCIAL}$"), _social(match, key))
        .when(match.rlike(f"^{_DATE}$"), _date(match, key))
        .when(match.rlike(f"^{_PHONE}$"), _phone(match, key))
        .when(match.rlike(f"^(?:{_FOURS})$"), _cards(match, key))
        .otherwise(_card(match, key))
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns with the personal data in `text_col` replaced.

    Text between the values is kept exactly. Null and empty texts stay as they are, repeated rows get equal results,
    and no other column is read or changed. Keep the key secret: who has it can undo the permutation.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    gaps = F.split(text, PATTERN, -1)
    fresh = F.concat(F.transform(found, lambda match: pseudonym(match, key)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(gaps, fresh, lambda gap, value: F.concat(gap, value)), "")
    return docs.withColumn(text_col, F.when(text.rlike(PATTERN), joined).otherwise(text))
