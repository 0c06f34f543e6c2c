"""Personal data: an automaton finds anchors, and a parser for each kind expands them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import plain

travels_with_tasks(__name__)

KINDS = ("email", "ip", "card", "phone", "url", "iban")
#: What announces each kind; single digits start addresses and card numbers.
ANCHORS = {"@": "email", "+": "phone", "://": "url", "IBAN": "iban", "iban": "iban", **dict.fromkeys("0123456789", "number")}

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
ADDRESS_RUN = re.compile(r"[0-9.]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
CARD_RUN = re.compile(r"[0-9\x20-]+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
URL_REST = re.compile(r"[^\s\"'<>]+")
IBAN = re.compile(r"[Ii][Bb][Aa][Nn][:\x20]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")

#: Characters of an account number by country.
IBAN_CHARS = {country: int(n) for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


def luhn_valid(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def iban_end(text: str, start: int, end: int) -> int:
    """Where the account number that begins at ``start`` ends: its country gives its length.

    What follows may look like a part of it. Numbers of unknown countries go on to ``end``.
    """
    left = IBAN_CHARS.get(text[start:start + 2])
    for at in range(start, end):
        if left == 0:
            return at
        if left and text[at] != " ":
            left -= 1
    return end


def iban_valid(account: str) -> bool:
    """The check-digit rule of bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def personal_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, str, int]]:
    """Start, place of the kind, kind and end of each span, in order.

    Within a kind matches don't overlap: each kind goes on where its last
    match ended, also if that one failed its check.
    """
    found, done = [], dict.fromkeys((*KINDS, "number"), 0)

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = max(done[kind], end)
        if valid:
            found.append((start, KINDS.index(kind), kind, end))

    for last, (kind, length) in anchors.iter(text):
        at = last - length + 1
        if kind == "number":
            # Matches can't leave the run of characters that the kind allows, so a run is read once.
            if at >= done["ip"]:
                end = ADDRESS_RUN.match(text, at).end()
                for m in ADDRESS.finditer(text, at, end):
                    add("ip", *m.span(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")))
                done["ip"] = end
            if at >= done["card"]:
                end = CARD_RUN.match(text, at).end()
                for m in CARD.finditer(text, at, end):
                    digits = m[0].replace(" ", "").replace("-", "")
                    add("card", *m.span(), 12 <= len(digits) <= 19 and luhn_valid(digits))
                done["card"] = end
        elif at < done[kind]:
            continue
        elif kind == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                add("email", start, m.end())
        elif kind == "phone":
            if m := PHONE.match(text, at):
                add("phone", *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif kind == "url":
            start = at
            while start > done["url"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := URL_REST.match(text, last + 1)):
                add("url", start, m.end())
        elif m := IBAN.match(text, at):
            start, end = m.start(1), iban_end(text, *m.span(1))
            account = text[start:end].replace(" ", "")
            add("iban", start, end, len(account) == IBAN_CHARS.get(account[:2], len(account)) and iban_valid(account))
    return sorted(found)


def find_personal_data(text: str | Column = "text") -> Column:
    """Spans of e-mail, network, card, phone, web and bank account numbers in a text.

    An array of ``start, rule, kind, end`` in this order, in characters, ends
    exclusive. Null and empty texts have none.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        anchors = ahocorasick.Automaton()
        for anchor, kind in ANCHORS.items():
            anchors.add_word(anchor, (kind, len(anchor)))
        anchors.make_automaton()
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rule", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[dict(zip(("start", "rule", "kind", "end"), s)) for s in personal_spans(t.as_py(), anchors)]
                            for t in texts], kind)

    return F.arrow_udf(run, "array<struct<start:int,rule:int,kind:string,end:int>>")(plain(text))
