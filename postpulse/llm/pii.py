"""Personal data in texts: e-mail and IP addresses, payment cards, phones, IBANs.

Each kind has a pattern that proposes spans and a check that confirms them:
Luhn for cards, mod-97 for IBANs, ranges and digit counts for the rest. Every
confirmed span then gets a score, raised by words nearby that name its kind
("phone", "Karte") and lowered by words that name something else ("order",
"version").

Patterns take the leftmost longest run, so a number with another behind it
comes as one run that fails its check. Such runs are read once more, group by
group. These finds, IBANs, and phones without a country code are reported only
if their score reaches ``min_score``; spans that pass in the first reading are
always reported, whatever their neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import map_columns

KINDS = ("email", "ip", "card", "phone", "iban")

# Possessive quantifiers keep every search linear in the text.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
GROUP = re.compile("[0-9]+")

# The score of a confirmed span without any telling word nearby.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8}
LOCAL_PHONE_SCORE, CONTEXT, WINDOW = 0.3, 0.3, 40
NAMES = {kind: re.compile(rf"(?i)\b(?:{words})") for kind, words in {
    "email": "e-?mail|mail|contact|write|écri|correo|schreib",
    "ip": "ip|host|server|login|address|adresse|dirección",
    "card": "card|visa|mastercard|amex|credit|carte|karte|tarjeta|pay",
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|appel|anruf|handy|llam|móvil",
    "iban": "iban|bank|account|konto|compte|cuenta|bic|transfer",
}.items()}
OTHERS = re.compile(r"(?i)\b(?:order|invoice|isbn|issn|version|release|serial|part no|article|sku|ticket|commande|bestell|pedido)")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has the right check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters cost nothing."""
    done = 0
    for found in DOMAIN.finditer(text):
        at = found.start()
        begin = max(done, text.rfind("@", done, at) + 1)
        start = begin + len(text[begin:at].rstrip(LOCAL))
        if start < at:
            done = found.end()
            yield start, done


def _is_ip(span: str) -> bool:
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in span.split(".")))


def _digits(span: str) -> str:
    return "".join(GROUP.findall(span))


def _card_inside(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Cards among the digit groups of a longer run: one group, or groups of four."""
    groups = [found.span() for found in GROUP.finditer(text, start, end)]
    at = 0
    while at < len(groups):
        size = 4 if all(b - a == 4 for a, b in groups[at:at + 4]) and len(groups) >= at + 4 else 1
        a, b = groups[at][0], groups[at + size - 1][1]
        number = _digits(text[a:b]) if b - a <= 19 else ""
        if 14 <= len(number) <= 19 and luhn(number):
            yield a, b
            at += size
        else:
            at += 1


def _phone_inside(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The first groups of a longer run that make up a whole phone number."""
    count = 0
    for found in GROUP.finditer(text, start, end):
        count += found.end() - found.start()
        if count >= 10:
            if count <= 15:
                yield start, found.end()
            return


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """IBANs; capitals behind one may belong to the next word, so shorter ends
    at a space are tried too."""
    for found in IBAN.finditer(text):
        span = found[0]
        while len(span) >= 15:
            if mod97(span.replace(" ", "")):
                yield found.start(), found.start() + len(span)
                break
            span = span[:max(span.rfind(" "), 0)]


def _numbers(text: str, sure: list[tuple], more: list[tuple]) -> None:
    """Add confirmed spans of the first reading to ``sure``, others to ``more``."""
    for found in IP.finditer(text):
        if _is_ip(found[0]):
            sure.append((*found.span(), "ip"))
    for found in CARD.finditer(text):
        size = found.end() - found.start()
        if size >= 14:
            number = _digits(found[0])
            if 14 <= len(number) <= 19 and luhn(number):
                sure.append((*found.span(), "card"))
            elif len(number) > 14:
                more += ((*span, "card", SCORES["card"]) for span in _card_inside(text, *found.span()))
    if "+" in text:
        for found in PHONE.finditer(text):
            count = len(_digits(found[0]))
            if 10 <= count <= 15:
                sure.append((*found.span(), "phone"))
            elif count > 15:
                more += ((*span, "phone", SCORES["phone"]) for span in _phone_inside(text, *found.span()))
    more += ((*span, "iban", SCORES["iban"]) for span in _ibans(text))
    more += ((*found.span(), "phone", LOCAL_PHONE_SCORE) for found in LOCAL_PHONE.finditer(text))


def find(text: str | None, min_score: float = 0.5) -> list[tuple[int, int, str, float, bool]]:
    """Spans (start, end, kind, score, first) of ``text`` by start, then kind;
    places are code points, ``end`` exclusive. ``first`` is true for spans of
    the first reading. A null or empty text has none."""
    text = text or ""
    sure, more = [(*span, "email") for span in _emails(text)], []
    if GROUP.search(text):
        _numbers(text, sure, more)

    def score(start, end, kind, value):
        around = text[max(0, start - WINDOW):start] + " " + text[end:end + WINDOW // 2]
        value += CONTEXT * (bool(NAMES[kind].search(around)) - bool(OTHERS.search(around)))
        return round(min(max(value, 0.0), 1.0), 2)

    spans = [(start, end, kind, score(start, end, kind, SCORES[kind]), True) for start, end, kind in sure]
    if more:
        # Of overlapping spans the surest stays; sorted sweeps keep this cheap for texts full of numbers.
        more = [(start, end, kind, score(start, end, kind, value), False) for start, end, kind, value in more]
        more = [span for span in more if span[3] >= min_score]
        taken = bytearray(len(text) if more else 0)
        for start, end, *_ in spans if more else ():
            taken[start:end] = b"\1" * (end - start)
        for span in sorted(more, key=lambda span: (-span[3], span)):
            if 1 not in taken[span[0]:span[1]]:
                taken[span[0]:span[1]] = b"\1" * (span[1] - span[0])
                spans.append(span)
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """One row (id, spans) per row of ``docs``, repeated rows and null ids
    included. ``spans`` is an array of (kind, start, end, score, first, value),
    empty for null and empty texts; see ``find``. Other columns are not read."""
    def run(ids, texts):
        return [ids, [[{"kind": kind, "start": start, "end": end, "score": score, "first": first, "value": text[start:end]}
                       for start, end, kind, score, first in find(text, min_score)] for text in texts]]

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return map_columns(source, run, f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, "
                                    "score: double, first: boolean, value: string>>")
