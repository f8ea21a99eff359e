"""Format-preserving pseudonyms for personal data in texts.

Card numbers, bank accounts, phone numbers, social security numbers, network
addresses, e-mail addresses and dates are found by pattern and then validated,
by check digits or ranges, so that other numbers stay as they are.  A keyed
Feistel network permutes each value among all values of its format: a card
number becomes another valid card number, a date another date.  Equal values get
equal pseudonyms in every document and however they are written, no value is its own pseudonym, and whoever
has the key can turn them back.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

PERSONAL = re.compile(
    r"""
      (?P<email> (?<![\w.+-]) [\w.+-]{1,64} @ (?:[A-Za-z0-9-]{1,63}\.){1,8} [A-Za-z]{2,24} (?![\w-]) )
    | (?P<account> (?<![A-Za-z0-9]) [A-Z]{2}\d{2} (?:[ ]?[A-Z0-9]{4}){2,7} (?:[ ]?[A-Z0-9]{1,3})? (?![A-Za-z0-9]) )
    | (?P<date> (?<![\w./-]) (?:\d{4}-\d{1,2}-\d{1,2} | \d{1,2}/\d{1,2}/\d{4} | \d{1,2}\.\d{1,2}\.\d{4}) (?!(?!T\d)[\w/-]|\.\d) )
    | (?P<address> (?<![\w.]) \d{1,3} (?:\.\d{1,3}){3} (?![\w]|\.\d) )
    | (?P<social> (?<![\w-]) \d{3}-\d{2}-\d{4} (?![\w-]) )
    | (?P<phone> (?<![\w+]) (?: \+\d{1,3}[ .-]? (?:\(\d{1,4}\)[ .-]?)? \d{2,4} (?:[ .-]?\d{2,4}){1,4}
                              | \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}[.-]\d{3}[.-]\d{4} ) (?![\w-]) )
    | (?P<card> (?<![\w.-]) \d (?:[ -]?\d){12,18} (?![\w-]) )
    """,
    re.VERBOSE,
)
MAY_HOLD_SOME = re.compile(r"[@\d]")
# How cards are printed: unbroken, in fours, or as 4-6-5 and 4-6-4 digits.
PRINTED_CARD = re.compile(r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)")
LONG_GROUPS = re.compile(r"\d{4,}(?:[ -]\d{4,})*(?!\d)")
PART_OF_DATE = re.compile(r"[./]\d")
FIRST_GROUP = re.compile(r"\W?\w*")
# Country calling codes of two digits; 1 and 7 stand alone, and all others have three.
TWO_DIGIT_COUNTRIES = (
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
    "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98"
).split()
# No value is longer than this.
MOST_CHARS = 700


class Feistel:
    """A keyed permutation of the numbers below any size, without fixed points.

    ``_mix`` permutes the numbers below ``size`` with a Feistel network over two
    halves, walking on while a result is out of range.  The pseudonym is the
    value whose mixed number follows the mixed number of the original, so it
    always differs from it if ``size`` is over 1.
    """

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _round(self, kind: str, number: int, half: int, size: int) -> int:
        need = (size.bit_length() + 7) // 8 + 8
        text = f"{kind}:{number}:{size}:{half}".encode()
        blocks = (blake2b(text, key=self.key, digest_size=64, salt=bytes([i])).digest() for i in range(need // 64 + 1))
        return int.from_bytes(b"".join(blocks)[:need], "big") % size

    def _mix(self, value: int, size: int, kind: str, back: bool = False) -> int:
        side = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, side)
            for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = (right - self._round(kind, number, left, side)) % side, left
                else:
                    left, right = right, (left + self._round(kind, number, right, side)) % side
            value = left * side + right
            if value < size:
                return value

    def permute(self, value: int, size: int, kind: str, back: bool = False) -> int:
        step = -1 if back else 1
        return self._mix((self._mix(value, size, kind) + step) % size, size, kind, back=True)


def permute_characters(text: str, cipher: Feistel, kind: str, back: bool = False) -> str:
    """Replace digits by digits and letters a-z by letters of the same case; all else stays in place."""
    alphabets = [
        next((a for a in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in a), None) for c in text
    ]
    value, size = 0, 1
    for character, alphabet in zip(text, alphabets, strict=True):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(character), size * len(alphabet)
    if size == 1:
        return text
    shape = "".join(alphabet[0] if alphabet else "." for alphabet in alphabets)
    value = cipher.permute(value, size, f"{kind}:{shape}", back)
    found = list(text)
    for place in reversed(range(len(text))):
        if alphabet := alphabets[place]:
            value, digit = divmod(value, len(alphabet))
            found[place] = alphabet[digit]
    return "".join(found)


def luhn_digit(payload: str) -> str:
    """The check digit of a card number without it."""
    doubled = (2 * int(digit) if place % 2 == 0 else int(digit) for place, digit in enumerate(reversed(payload)))
    return str(-sum(n // 10 + n % 10 for n in doubled) % 10)


def _in_shape(digits: str, shape: str) -> str:
    """``digits`` with the separators of ``shape``."""
    left = iter(digits)
    return "".join(next(left) if c.isalnum() else c for c in shape)


def _card(text: str, cipher: Feistel, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if len(digits) < 13 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = digits[0] + permute_characters(digits[1:-1], cipher, "card", back)
    return _in_shape(payload + luhn_digit(payload), text)


def _account_check(country: str, rest: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in rest + country + "00")) % 97


def _account(text: str, cipher: Feistel, back: bool) -> str | None:
    packed = text.replace(" ", "")
    country, check, rest = packed[:2], packed[2:4], packed[4:]
    if not 11 <= len(rest) <= 30 or int(check) != _account_check(country, rest):
        return None
    rest = permute_characters(rest, cipher, "account" + country, back)
    return _in_shape(f"{country}{_account_check(country, rest):02d}{rest}", text)


def _address(text: str, cipher: Feistel, back: bool) -> str | None:
    parts = text.split(".")
    if any(int(part) > 255 or part != str(int(part)) for part in parts):
        return None
    value = cipher.permute(int.from_bytes(bytes(map(int, parts)), "big"), 2**32, "address", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _social(text: str, cipher: Feistel, back: bool) -> str | None:
    """Area 001-899 without 666, group 01-99 and serial 0001-9999 are valid."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(cipher.permute(value, 898 * 99 * 9999, "social", back), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _phone(text: str, cipher: Feistel, back: bool) -> str | None:
    """Permute the digits after the country code, however they are grouped.

    Without a country code only North American numbers are found, so they count as such.
    """
    digits = re.sub(r"\D", "", text)
    if not text.startswith("+"):
        return _in_shape(permute_characters(digits, cipher, "phone1", back), text)
    country = digits[: 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_COUNTRIES else 3]
    if not 7 <= len(digits) <= 15 or country == "1" and len(digits) != 11:
        return None
    return _in_shape(country + permute_characters(digits[len(country) :], cipher, "phone" + country, back), text)


def _look(day: date) -> tuple[bool, bool, bool]:
    """Whether day and month have one digit, and whether the day could be a month."""
    return day.day < 10, day.month < 10, day.day <= 12


def _date(text: str, cipher: Feistel, back: bool) -> str | None:
    """Day before month, or month before day where only that is a date."""
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    for order in ("%Y-%m-%d",) if mark == "-" else (f"%d{mark}%m{mark}%Y", f"%m{mark}%d{mark}%Y"):
        fields = order.replace(mark, "").replace("%", "")
        values = dict(zip(fields, map(int, parts), strict=True))
        try:
            day = date(values["Y"], values["m"], values["d"])
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        # Dates are exchanged with those that look alike in every way of writing, so one date has one
        # pseudonym in all of them, and it can be turned back.
        days = (LAST_DAY - FIRST_DAY).days + 1
        number = (day - FIRST_DAY).days
        while True:
            number = cipher.permute(number, days, "date", back)
            found = FIRST_DAY + timedelta(number)
            if _look(found) == _look(day):
                values = {"Y": found.year, "m": found.month, "d": found.day}
                return mark.join(f"{values[field]:0{len(part)}d}" for field, part in zip(fields, parts, strict=True))
    return None


def _email(text: str, cipher: Feistel, back: bool) -> str | None:
    name, domain = text.split("@")
    return f"{permute_characters(name, cipher, 'email', back)}@{domain}"


KINDS: dict[str, Callable[[str, Feistel, bool], str | None]] = {
    "email": _email,
    "account": _account,
    "date": _date,
    "address": _address,
    "social": _social,
    "phone": _phone,
    "card": _card,
}


def _readings(found: re.Match, inside: bool) -> Iterator[str]:
    """What a match can stand for, the likeliest first: all of it, or less if other numbers follow the value.

    ``inside`` tells that it begins within an earlier match; then digits count as
    a card only if they are grouped like one.
    """
    text, kind = found.group(), found.lastgroup
    whole = text
    if kind == "card":
        if printed := PRINTED_CARD.match(text):
            yield printed.group()
        long = LONG_GROUPS.match(text)
        whole = long.group() if long else ""
        if not inside and not PART_OF_DATE.match(found.string, found.end()):
            yield text
    if whole:
        yield whole
    if kind in ("account", "card", "phone"):
        for place in reversed(range(len(whole))):
            if whole[place] in " .-":
                yield whole[:place]


def _next_value(text: str, at: int, cipher: Feistel, back: bool) -> tuple[int, int, int, str, str] | None:
    """The next valid value from ``at`` on: where the matches around it begin, its start, end and kind, and its pseudonym."""
    begin = tried = at
    while found := PERSONAL.search(text, at):
        start = found.start()
        inside = start < tried
        if not inside:
            begin, tried = start, found.end()
        for reading in _readings(found, inside):
            new = KINDS[found.lastgroup](reading, cipher, back)
            if new is not None:
                return begin, start, start + len(reading), found.lastgroup, new
        at = FIRST_GROUP.match(text, start).end()
    return None


def pseudonymise(text: str | None, cipher: Feistel, back: bool = False) -> tuple[str | None, int]:
    """A text with its personal values permuted, and how many there were; ``back`` restores the originals."""
    if not text or not MAY_HOLD_SOME.search(text):
        return text, 0
    parts, at, count = [], 0, 0
    while value := _next_value(text, at, cipher, back):
        begin, start, end, kind, new = value
        if begin < start or kind in ("account", "card"):
            # By chance the new digits can be valid together with a number beside them.  Such
            # pseudonyms are passed over, since they could not be turned back.
            low = max(0, begin - 1)
            before, after = text[low:start], text[end : start + MOST_CHARS]
            while (again := _next_value(before + new + after, begin - low, cipher, back)) is None or again[1:3] != (
                start - low,
                end - low,
            ):
                new = KINDS[kind](new, cipher, back)
        parts += [text[at:start], new]
        at, count = end, count + 1
    return "".join([*parts, text[at:]]), count


def pseudonymise_documents(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", back: bool = False
) -> DataFrame:
    """``(id_col, text, n_values)`` for every row: its text with pseudonyms, and how many values were replaced.

    A null text stays null.  Repeated rows each get a row, null ids are kept,
    other columns are ignored, and an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cipher = Feistel(key)
        for batch in batches:
            found = [pseudonymise(text, cipher, back) for text in batch["_text"]]
            yield pd.DataFrame({id_col: batch[id_col], "text": [f[0] for f in found], "n_values": [f[1] for f in found]})

    return docs.select(id_col, F.col(text_col).alias("_text")).mapInPandas(
        replace, f"`{id_col}` {id_type}, text string, n_values long"
    )
