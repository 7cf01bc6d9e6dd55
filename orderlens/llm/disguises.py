"""Personal data written so that plain patterns miss it: ``jane at example dot org``.

Each form is put back into its plain shape. Some forms hardly ever mean anything else and are
*clear*. Others are common in harmless text (``look at example.org``, any number in groups), and
only what else stands in the text can tell.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Words for the two signs of an address in English, Spanish, French, German and Portuguese.
AT_WORDS = "at|arroba|arobase"
DOT_WORDS = "dot|punto|point|punkt|ponto"

_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
# Starting with one set of signs lets the search skip quickly to the places worth a look.
_AT = re.compile(rf"[@aA](?<=[\s\[({{<].)(?:(?<=@)|(?<=[aA])(?i:{'|'.join(w[1:] for w in AT_WORDS.split('|'))}))(?=[\s\])}}>])")
_AT_LEFT, _AT_RIGHT = re.compile(rf"(?:{_OPEN}|\s)$"), re.compile(rf"{_CLOSE}|\s")
_DOT = rf"(?:{_OPEN}(?:{DOT_WORDS}|\.){_CLOSE}|\s(?:{DOT_WORDS})\s|\.)"
_DOTS = re.compile(_DOT, re.I)
# An address has at most 64 characters before its sign, and a host's parts at most 63.
_BEFORE = re.compile(rf"(?<![A-Za-z0-9_%+-])[A-Za-z0-9_%+-]+(?:{_DOT}[A-Za-z0-9_%+-]+)*$", re.I)
_HOST = re.compile(rf"[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{0,8}}{_DOT}[A-Za-z]{{2,24}}(?![A-Za-z0-9-])", re.I)
_LOCAL_REACH = 80

_IP = re.compile(rf"[0-9](?<![0-9.].)[0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])", re.I)
_CARD = re.compile(r"[0-9](?<![0-9].)[0-9]{3,5}( ?[._/] ?| - )[0-9]{4,6}(?:\1[0-9]{2,7}){1,3}(?![0-9])")
_PHONE = re.compile(r"[0-9](?<![0-9+.@-].)[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,7}\)?){1,5}(?![0-9@])")
_PLUS = re.compile(r"(?:\bplus )?\(?$", re.I)
_NOT_DIGIT = re.compile(r"[^0-9]")
_HAS_DIGIT = re.compile(r"[0-9]")


class Disguise(NamedTuple):
    """A place in a text, the kind it reads as, its plain shape, and whether that is clear."""

    start: int
    stop: int
    kind: str
    plain: str
    clear: bool


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    for sign in _AT.finditer(text):
        left = _AT_LEFT.search(text, max(0, sign.start() - 3), sign.start())
        right = _AT_RIGHT.match(text, sign.end())
        host = left and _HOST.match(text, right.end())
        before = host and _BEFORE.search(text[max(0, left.start() - _LOCAL_REACH) : left.start()])
        if before:
            plain = f"{_DOTS.sub('.', before[0])}@{_DOTS.sub('.', host[0])}"
            spelled = any(dot != "." for dot in _DOTS.findall(host[0]))
            yield Disguise(left.start() - len(before[0]), host.end(), "email", plain, spelled or not left[0].isspace())


def disguises(text: str) -> list[Disguise]:
    """All disguised forms in ``text`` by place; of those that overlap, the first found stays.

    Addresses are looked for first, then IP addresses, cards and phone numbers.
    """
    found = list(_emails(text))
    if _HAS_DIGIT.search(text):
        for m in _IP.finditer(text):
            plain = _DOTS.sub(".", m[0])
            if plain != m[0] and all(int(part) <= 255 for part in plain.split(".")):
                found.append(Disguise(*m.span(), "ip", plain, True))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(Disguise(*m.span(), "card", digits, True))
        for m in _PHONE.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 9 <= len(digits) <= 15:
                plus = _PLUS.search(text, max(0, m.start() - 6), m.start())
                found.append(Disguise(plus.start(), m.end(), "phone", digits, len(plus[0]) > 1))
    kept: list[Disguise] = []
    for d in sorted(found, key=lambda d: d.start):  # a stable sort: kinds stay in the order above
        if not kept or d.start >= kept[-1].stop:
            kept.append(d)
    return kept
