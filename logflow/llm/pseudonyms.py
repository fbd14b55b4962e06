"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates, addresses and keys that pass their format's checks are replaced
by a keyed permutation of the same format's values.  Equal values thus stay
equal in all documents, different ones stay different, and the replacements
still pass the checks.
"""

from __future__ import annotations

import re
from calendar import month_name
from collections.abc import Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
KINDS = ("email", "ip", "phone", "card", "iban", "ssn", "date", "secret")
_MONTHS = [name[:3].lower() for name in month_name[1:]]
_MONTH = "(?:" + "|".join(f"{name}|{name[:3]}" for name in month_name[1:]) + ")"
_PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<secret>(?<![\w])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\w]))"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<date>(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}[/.]\d{1,2}[/.]\d{4}"
    rf"|{_MONTH} \d{{1,2}},? \d{{4}}|\d{{1,2}} {_MONTH} \d{{4}})(?![\w/-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<![\w+])\+\d{8,15}(?!\w))"
)
# No pattern spans lines, and all need one of these characters.
_MARK = re.compile(r"[@0-9]")
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


@lru_cache(100_000)
def permuted(value: int, size: int, kind: str, key: bytes) -> int:
    """A keyed permutation of 0..size-1 for each ``kind``: a Feistel network on two digits.

    The digits' base is the root of ``size``, rounded up; values that fall
    outside are permuted again until they are inside.
    """
    base = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, base)
        for step in range(ROUNDS):
            mixed = blake2b(f"{kind}|{size}|{step}|{right}".encode(), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(mixed, "big")) % base
        value = left * base + right
        if value < size:
            return value


def _digits(text: str, kind: str, key: bytes, alphabet: str = "0123456789") -> str:
    """Permute the characters of ``text`` that are in ``alphabet``, as one number."""
    base, number, n = len(alphabet), 0, 0
    for c in text:
        if c in alphabet:
            number, n = number * base + alphabet.index(c), n + 1
    if not n:
        return text
    number, out = permuted(number, base**n, kind, key), []
    for c in reversed(text):
        if c in alphabet:
            number, digit = divmod(number, base)
            c = alphabet[digit]
        out.append(c)
    return "".join(reversed(out))


@lru_cache(1000)
def _letters_like(c: str) -> str:
    """The small letters (and ASCII digits) that can stand for ``c``: those next to it in its script; none for signs."""
    if c.isascii():
        return "abcdefghijklmnopqrstuvwxyz0123456789" if c.isalnum() else ""
    row = ord(c) & ~127
    return "".join(x for x in map(chr, range(row, row + 128)) if x.isalpha() and x.lower() == x) if c.isalpha() else ""


def luhn_valid(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def iban_valid(text: str) -> bool:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _email(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    alphabets = [_letters_like(c) for c in name.lower()]
    number, size = 0, 1
    for c, letters in zip(name.lower(), alphabets):
        if c in letters:
            number, size = number * len(letters) + letters.index(c), size * len(letters)
    if size == 1:
        return text
    number, out = permuted(number, size, "email", key), []
    for c, letters in zip(reversed(name.lower()), reversed(alphabets)):
        if c in letters:
            number, place = divmod(number, len(letters))
            c = letters[place]
        out.append(c)
    return f"{''.join(reversed(out))}@{host}"


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    number = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip", key)
    return ".".join(map(str, number.to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str | None:
    country = re.match(r"\+\d{1,3}(?=[ .(-])[ .-]?|\+\d", text)
    start = country.end() if country else 0
    if not 7 <= sum(c.isdigit() for c in text) <= 15:
        return None
    return text[:start] + _digits(text[start:], "phone", key)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not luhn_valid(digits) or not digits.strip("0"):
        return None
    # The first digit (the network) stays; the last is the check digit.
    first = re.search(r"\d", text).end()
    body = text[:first] + _digits(text[first:-1], "card", key)
    return next(body + c for c in "0123456789" if luhn_valid(re.sub(r"\D", "", body) + c))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or not iban_valid(plain):
        return None
    body = _digits(text[4:], "iban" + plain[:2], key)
    check = next(f"{c:02}" for c in range(2, 99) if iban_valid(f"{text[:2]}{c:02}{body.replace(' ', '')}"))
    return text[:2] + check + body


def _ssn(text: str, key: bytes) -> str | None:
    valid = lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"
    if not valid(text):
        return None
    text = _digits(text, "ssn", key)
    while not valid(text):
        text = _digits(text, "ssn", key)
    return text


def _date(text: str, key: bytes) -> str | None:
    word = re.search(r"[^\W\d]+", text)
    numbers = re.findall(r"\d+", text)
    parts = [int(x) for x in numbers]
    if word:
        order = "dmy" if text[0].isdigit() else "mdy"
        parts.insert(order.index("m"), _MONTHS.index(word[0][:3].lower()) + 1)
    else:
        order = "ymd" if parts[0] > 31 else "mdy" if parts[1] > 12 else "dmy"
    given = dict(zip(order, parts))
    try:
        old = new = date(given["y"], given["m"], given["d"])
    except ValueError:
        return None
    if not _FIRST_DAY <= old.toordinal() <= _LAST_DAY:
        return None
    # Days over 12 stay over 12: they tell which of day and month comes first.
    while new is old or (new.day > 12) != (old.day > 12):
        new = date.fromordinal(_FIRST_DAY + permuted(new.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date", key))
    width = 1 if word or min(map(len, numbers)) == 1 else 2
    shown = {"y": str(new.year), "m": f"{new.month:0{width}}", "d": f"{new.day:0{width}}"}
    if word:
        shown["m"] = month_name[new.month] if len(word[0]) > 3 else month_name[new.month][:3]
    values = iter(order)
    return re.sub(r"\w+", lambda _: shown[next(values)], text)


def _secret(text: str, key: bytes) -> str:
    return _digits(text, "secret", key, "0123456789ABCDEF" if text.upper() == text and not text.isdigit() else "0123456789abcdef")


_REPLACE = {"email": _email, "ip": _ip, "phone": _phone, "card": _card, "iban": _iban, "ssn": _ssn, "date": _date, "secret": _secret}


def pseudonymised(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """``text`` with its personal data replaced, and how many of each kind there were."""
    counts: dict[str, int] = {}

    def replace(match: re.Match) -> str:
        new = _REPLACE[match.lastgroup](match[0], key)
        if new is None or new == match[0]:
            return match[0]
        counts[match.lastgroup] = counts.get(match.lastgroup, 0) + 1
        return new

    if not _MARK.search(text):
        return text, counts
    return "\n".join(_PATTERN.sub(replace, line) if _MARK.search(line) else line for line in text.split("\n")), counts


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replace personal data in whole texts by pseudonyms of the same format.

    Kinds: e-mail addresses, IPv4 addresses, telephone numbers, payment cards
    (Luhn check), IBANs (check digits), US social security numbers, dates from
    1900 to 2099 (year first, day first, or month first if only that fits; months also as English words), and keys of 32 or more hexadecimal digits (not letters alone).  Values that fail
    their check stay.  Adds ``replaced``, a map from kind to count (empty if
    there were none); a null text stays null.  ``key`` fixes the permutations:
    keep it secret, and the same for all runs whose results are to be linked.
    """
    secret = key.encode()[:64]

    def replace(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            done = [(None, {}) if text is None else pseudonymised(text, secret) for text in series]
            yield pd.DataFrame({"text": pd.Series([t for t, _ in done], dtype=object), "replaced": pd.Series([c for _, c in done], dtype=object)})

    done = docs.withColumn("replaced", F.pandas_udf(replace, "text string, replaced map<string,int>")(F.col(text_column)))
    return done.withColumn(text_column, F.col("replaced.text")).withColumn("replaced", F.col("replaced.replaced"))
