"""Format-preserving pseudonyms for personal data.

Each value is a number in the range of all values of its format: so many
digits, the days of two centuries, the addresses of a network. A keyed
Feistel cipher permutes that range, and the result is written in the form of
the original. Equal values get equal pseudonyms in every document, different
values different ones, and only the key holder can tell which is which.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from crewbooks.llm.texts import add_text_columns

ROUNDS = 8
DAY0, DAYS = date(1900, 1, 1), 73_049  # to the end of 2099


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """The place of ``value`` in a keyed permutation of 0..size-1."""
    if size < 2:
        return value
    half = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half) - 1
    while True:  # walk on until back in the range
        left, right = value >> half, value & mask
        for r in range(ROUNDS):
            word = blake2b(b"%d|%d" % (r, right), key=key, person=tweak.encode()[:16], digest_size=max(8, half // 8 + 1)).digest()
            left, right = right, left ^ (int.from_bytes(word, "little") & mask)
        value = left << half | right
        if value < size:
            return value


def _characters(text: str, key: bytes, kind: str, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """``text`` with digits for digits, letters for letters in their case, and
    all else as it was."""
    value, size, at = 0, 1, []
    for i, c in enumerate(text):
        ring = "0123456789" if c in "0123456789" and letters != "0123456789abcdef" else letters
        if (place := ring.find(c.lower())) >= 0:
            value, size = value * len(ring) + place, size * len(ring)
            at.append((i, ring))
    value = permute(value, size, key, f"{kind}{size.bit_length()}")
    out = list(text)
    for i, ring in reversed(at):
        value, place = divmod(value, len(ring))
        out[i] = ring[place].upper() if text[i].isupper() else ring[place]
    return "".join(out)


def _luhn(digits: str) -> int:
    """The check digit that belongs behind ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _refill(form: str, digits: str) -> str:
    """``form`` with its digits replaced by ``digits``."""
    new = iter(digits)
    return re.sub("[0-9]", lambda _: next(new), form)


def _email(text: str, key: bytes) -> str:
    name, _, host = text.partition("@")
    return f"{_characters(name, key, 'email')}@{host}"


def _card(text: str, key: bytes) -> str:
    digits = re.sub("[^0-9]", "", text)
    if _luhn(digits[:-1]) != int(digits[-1]):
        return text
    new = _characters(digits[:-1], key, "card")
    return _refill(text, new + str(_luhn(new)))


def _iban(text: str, key: bytes) -> str:
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    plain = text.replace(" ", "")
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return text
    rest = _characters(plain[4:], key, "iban")
    new = iter(f"{plain[:2]}{98 - number(rest + plain[:2] + '00') % 97:02d}{rest}")
    return "".join(c if c == " " else next(new) for c in text)


def _address(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str:
    a, sep, b, _, c = re.split("([-./])", text)
    year_first = len(a) == 4
    y, m, d = (a, b, c) if year_first else (c, b, a)
    american = not year_first and int(m) > 12
    if american:
        m, d = d, m
    try:
        day = (date(int(y), int(m), int(d)) - DAY0).days
    except ValueError:
        return text
    if not 0 <= day < DAYS:
        return text
    new = DAY0 + timedelta(permute(day, DAYS, key, "date"))
    # A day above 12 keeps month and day in the order they were read in.
    parts = [f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"]
    return sep.join(parts if year_first else [parts[1], parts[2], parts[0]] if american else parts[::-1])


#: Country codes of fewer than three digits.
_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|")


def _phone(text: str, key: bytes) -> str:
    """One number has one pseudonym, however its digits are grouped."""
    code = _CODE.match(text)[0]
    return code + _refill(text[len(code):], _characters(re.sub("[^0-9]", "", text[len(code):]), key, "phone"))


#: The length of an account number (IBAN) in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_KNOWN = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
_OTHER = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"

#: How each kind of value is found and replaced; the first that fits counts.
KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    "iban": (rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_KNOWN}|{_OTHER})\b", _iban),
    "secret": (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])", lambda t, k: _characters(t, k, "secret", "0123456789abcdef")),
    "ip": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", _address),
    "date": (r"(?<![0-9.-])(?:[0-9]{4}(?P<s1>[-./])[0-9]{2}(?P=s1)[0-9]{2}|[0-9]{2}(?P<s2>[-./])[0-9]{2}(?P=s2)[0-9]{4})(?![0-9]|[-.][0-9])", _date),
    "phone": (r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z])|\+[0-9]{9,15}(?![0-9])"
              r"|(?<![0-9A-Za-z+])\+[0-9](?:[ .()/-]{0,3}[0-9]){7,14}(?![0-9])", _phone),
    "social": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda t, k: _characters(t, k, "social")),
    "number": (r"(?<![0-9A-Za-z.])(?:[0-9]{4}(?P<s3>[ -])[0-9]{4}(?P=s3)[0-9]{4}(?P=s3)[0-9]{1,7}|[0-9]{12,19})(?![0-9A-Za-z])", _card),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
#: Lines without any of these hold nothing to find.
_SIGNS = re.compile(r"@|[0-9]")


def pseudonymise(text: str, key: bytes, new=None) -> tuple[str, int]:
    """``text`` with its personal data replaced, and how many values were.
    Numbers in the form of a date, address, account or card that are none stay."""
    new = new or (lambda kind, value: KINDS[kind][1](value, key))
    count = 0

    def replaced(line: str) -> str:
        nonlocal count
        parts, done, at = [], 0, 0
        while match := _ANY.search(line, at):
            kind = next(k for k in KINDS if match[k] is not None)
            value = new(kind, match[0])
            at = match.end()
            if value != match[0]:
                count += 1
                parts += line[done : match.start()], value
                done = at
            elif kind == "iban":  # none after all, so other values may begin within
                at = match.start() + 4
        return "".join(parts) + line[done:]

    # Patterns never cross a line end, so only lines with a sign are searched.
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if _SIGNS.search(line):
            lines[i] = replaced(line)
    return "\n".join(lines), count


def pseudonymise_documents(docs: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and the number of replaced values
    in ``n_replaced``.

    Null texts stay null and empty ones empty, with nothing replaced. ``keep``
    names the columns to carry along, all by default; one called
    ``n_replaced`` is replaced. Whoever holds ``key`` can find a value's
    pseudonym again, so it belongs in a secret store.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    def make():
        new = lru_cache(100_000)(lambda kind, value: KINDS[kind][1](value, secret))

        def work(texts):
            done = [(None, 0) if t is None else pseudonymise(t.decode("utf-8"), secret, new) for t in texts]
            return [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())]

        return work

    columns = docs.columns if keep is None else keep
    order = [c for c in columns if c not in ("text", "n_replaced")]
    out = add_text_columns(docs, make, "text string, n_replaced long", keep=order)
    return out.select(*(c for c in columns if c != "n_replaced"), *([] if "text" in columns else ["text"]), "n_replaced")
