"""Format-preserving pseudonyms for personal data in text.

A value is validated (check digits, calendar, number plan), read as a number
within its format, permuted by a keyed Feistel network and written back in the
same format.  Equal values get equal pseudonyms in every document, whatever
their punctuation, and nobody without the key can invert them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from envpulse.llm.batches import append_columns

ROUNDS = 10

#: Each kind by its form in a text; the first that fits and validates counts.
FORMS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<![0-9A-Za-z])(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,}(?![0-9A-Za-z])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])",
    "date": r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![\w/-])",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
    "phone": r"(?<![\w.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])|(?<![\w.-])\+[0-9]{8,15}(?![\w-])",
}
FOUND = re.compile("|".join(f"(?P<{kind}>{form})" for kind, form in FORMS.items()), re.ASCII)
#: Every form has one of these; texts without them are left at once.
NEEDED = "[0-9@]"

FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


class Feistel:
    """A keyed permutation of the whole numbers under any bound."""

    def __init__(self, key: bytes):
        self.key = key

    def permute(self, value: int, bound: int, kind: str) -> int:
        """Where ``value`` (0 to ``bound`` - 1) goes; values outside are walked on until they are inside."""
        half = max(1, ((bound - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for n in range(ROUNDS):
                left, right = right, left ^ self._mixed(kind, bound, n, right, half) & mask
            value = left << half | right
            if value < bound:
                return value

    def _mixed(self, kind: str, bound: int, n: int, right: int, half: int) -> int:
        """``half`` keyed bits or more."""
        size = half // 8 + 9
        if half <= 512:
            return int.from_bytes(hmac.digest(self.key, f"{kind}:{bound}:{n}:{right}".encode(), "sha512")[:size], "big")
        # One checksum is too short for long values, which would stay readable beyond it.
        seed = hmac.digest(self.key, f"{kind}:{bound:x}:{n}:{right:x}".encode(), "sha512")
        return int.from_bytes(hashlib.shake_256(seed).digest(size), "big")

    def within(self, value: int, bound: int, kind: str, fits: Callable[[int], bool]) -> int:
        """As ``permute``, among the values that ``fits`` accepts; ``value`` is one of them."""
        value = self.permute(value, bound, kind)
        while not fits(value):
            value = self.permute(value, bound, kind)
        return value


def luhn_digit(digits: str) -> int:
    """The check digit that follows ``digits``."""
    doubled = [int(d) * (2 if k % 2 == 0 else 1) for k, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def iban_number(code: str) -> int:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4]))


def _into(form: str, symbols: str, allowed: str = string.digits) -> str:
    """Write ``symbols`` over the characters of ``form`` that are in ``allowed``."""
    rest = iter(symbols)
    return "".join(next(rest) if c in allowed else c for c in form)


class Pseudonyms:
    """Pseudonyms for each kind of value; None if a text only looks like one."""

    def __init__(self, key: bytes):
        self.feistel = Feistel(key)

    def _digits(self, digits: str, kind: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        size = len(digits)
        return str(self.feistel.within(int(digits), 10 ** size, kind, lambda v: fits(str(v).zfill(size)))).zfill(size)

    def _letters(self, text: str, kind: str, classes: tuple[str, ...]) -> str:
        """Permute each character within its class, all of them together."""
        classed = [next((c for c in classes if x in c), x) for x in text]
        value, bound = 0, 1
        for x, among in zip(text, classed):
            value, bound = value * len(among) + among.index(x), bound * len(among)
        value, made = self.feistel.permute(value, bound, f"{kind}:{'.'.join(str(len(c)) for c in classed)}"), []
        for among in reversed(classed):
            value, k = divmod(value, len(among))
            made.append(among[k])
        return "".join(reversed(made))

    def email(self, text: str) -> str:
        """The name before the @ changes; the domain stays."""
        name, at, domain = text.partition("@")
        return self._letters(name.lower(), "email", (string.ascii_lowercase, string.digits)) + at + domain

    def secret(self, text: str) -> str:
        """Keys and tokens keep their prefix and alphabet."""
        if text.startswith("AKIA"):
            return "AKIA" + self._letters(text[4:], "secret", (string.ascii_uppercase + string.digits,))
        return self._letters(text, "secret", (string.hexdigits[:16],))

    def iban(self, text: str) -> str | None:
        code = text.replace(" ", "")
        if iban_number(code) % 97 != 1:
            return None
        body = self._letters(code[4:], "iban:" + code[:2], (string.digits, string.ascii_uppercase))
        check = 98 - iban_number(f"{code[:2]}00{body}") % 97
        return _into(text, f"{code[:2]}{check:02d}{body}", string.ascii_uppercase + string.digits)

    def ip(self, text: str) -> str | None:
        parts = text.split(".")
        if any(int(p) > 255 or p != str(int(p)) for p in parts):
            return None
        value = self.feistel.permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        """A day of 1900 to 2099 becomes another one; the same day in another notation follows it."""
        mark = next(c for c in text if not c.isdigit())
        parts = text.split(mark)
        order = (0, 1, 2) if mark == "-" else (2, 1, 0)
        year, month, day = (int(parts[k]) for k in order)
        if mark == "/" and month > 12:
            order = (2, 0, 1)
            month, day = day, month
        try:
            value = dt.date(year, month, day).toordinal() - FIRST_DAY
        except ValueError:
            return None
        if not 0 <= value <= LAST_DAY - FIRST_DAY:
            return None
        moved = dt.date.fromordinal(FIRST_DAY + self.feistel.permute(value, LAST_DAY - FIRST_DAY + 1, "date"))
        fields = dict(zip(order, (f"{moved.year:04d}", f"{moved.month:02d}", f"{moved.day:02d}")))
        return mark.join(fields[k] for k in range(3))

    def ssn(self, text: str) -> str | None:
        valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
        digits = text.replace("-", "")
        return _into(text, self._digits(digits, "ssn", valid)) if valid(digits) else None

    def card(self, text: str) -> str:
        """Card numbers keep their scheme and a right check digit; other long numbers only their length.

        The latter may be bank accounts, most of which have no common check
        digit to tell them by, so they aren't left as they are.
        """
        digits = re.sub("[ -]", "", text)
        if luhn_digit(digits[:-1]) == int(digits[-1]):
            body = digits[0] + self._digits(digits[1:-1], "card:" + digits[0])
            return _into(text, body + str(luhn_digit(body)))
        wrong = lambda d: luhn_digit(d[:-1]) != int(d[-1])
        return _into(text, self._digits(digits, "account", wrong))

    def phone(self, text: str) -> str | None:
        """The country code stays; area codes and exchanges don't come to begin with 0 or 1 if they didn't."""
        country = re.match(r"\+[0-9]{1,3}(?=[ .(-])", text)
        rest = text[country.end():] if country else text
        digits = re.sub(r"\D", "", rest)
        if not 7 <= len(digits) <= 15:
            return None
        starts = (0, 3) if len(digits) == 10 else (0,)
        plain = [k for k in starts if digits[k] > "1"]
        fits = lambda d: [k for k in starts if d[k] > "1"] == plain
        return text[:len(text) - len(rest)] + _into(rest, self._digits(digits, "phone", fits))

    def replace(self, text: str) -> tuple[str, list[str]]:
        """The text with pseudonyms, and the kind of each."""
        kinds = []

        def one(found: re.Match) -> str:
            made = getattr(self, found.lastgroup)(found[0])
            if made is None:
                return found[0]
            kinds.append(found.lastgroup)
            return made

        return FOUND.sub(one, text), kinds


def pseudonymise(docs: DataFrame, key: bytes, *, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``pii_kinds``: the kind of each value, in order.

    Kinds: e-mail addresses, IBANs, IPv4 addresses, dates, social security
    numbers, card and account numbers, phone numbers, access keys and tokens.
    What only looks like one, as an impossible date, stays.  Null texts stay
    null and have no kinds, like empty ones.  All rows and other columns stay;
    an input column ``pii_kinds`` is replaced.
    """
    if len(key) < 16:
        raise ValueError("the key needs 16 bytes or more")
    order = [c for c in docs.columns if c.lower() != "pii_kinds"]

    def start():
        pseudonyms = Pseudonyms(key)

        def compute(texts: pa.Array) -> list:
            made: list = [None] * len(texts)
            kinds: list[list[str]] = [[] for _ in made]
            hits = pc.fill_null(pc.match_substring_regex(texts, NEEDED), False)
            at = np.flatnonzero(hits.to_numpy(zero_copy_only=False))
            for k, body in zip(at.tolist(), texts.filter(hits).to_pylist()):
                made[k], kinds[k] = pseudonyms.replace(body)
            return [pc.if_else(hits, pa.array(made, texts.type), texts), kinds]

        return compute

    return append_columns(docs, text, f"`{text}` string, pii_kinds array<string>", start).select(*[f"`{c}`" for c in order], "pii_kinds")
