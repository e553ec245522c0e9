"""Personal data: patterns propose spans, checksums confirm them, words nearby adjust their score.

All patterns take time in proportion to the text, also on long runs of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Span(NamedTuple):
    """Characters ``start`` up to and without ``end`` of a text; ``score`` lies between 0 and 1."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    return len(text) < 40 and 14 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


#: Characters of an account number by the country it begins with.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def _is_account(text: str) -> bool:
    account = text.replace(" ", "")
    return 15 <= len(account) <= 34 and passes_mod97(account)


def _accounts(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Places of account numbers. One ends where its country's numbers do, whatever words or numbers follow."""
    found = pattern.search(text)
    while found:
        start, end = found.span()
        taken = start + 4
        places = [at + 1 for at in range(start, end) if text[at] != " "]
        length = ACCOUNT_LENGTHS.get(text[start:start + 2], len(places))
        for at in (*places[length - 1:length], end):
            if (at == end or text[at] == " ") and _is_account(text[start:at]):
                yield start, at
                taken = at
                break
        found = pattern.search(text, taken)


class Rule(NamedTuple):
    """A kind of personal data. ``words`` near a span raise its score, ``against`` lower it."""

    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float
    words: tuple[str, ...]
    against: tuple[str, ...] = ()


_LOCAL_PART = "".join(map(chr, range(128)))
_LOCAL_PART = "".join(re.findall(r"[A-Za-z0-9._%+-]", _LOCAL_PART))
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# In the order in which spans that begin together are listed, after e-mail addresses.
RULES = {
    "ip": Rule(re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), _is_address, 0.6,
               ("ip", "address", "host", "server", "login"), ("version", "release", "section")),
    "card": Rule(re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card, 0.8,
                 ("card", "visa", "mastercard", "credit", "debit", "cvv", "expires"), ("isbn", "order", "tracking")),
    "phone": Rule(re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 10 <= len(_digits(text)) <= 15, 0.7,
                  ("phone", "tel", "call", "mobile", "fax", "whatsapp"), ("isbn", "version")),
    "iban": Rule(re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
                 _is_account, 0.9, ("iban", "account", "bank", "konto", "compte", "cuenta", "swift", "bic")),
    "ssn": Rule(re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
                lambda text: text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000",
                0.3, ("ssn", "social security", "taxpayer"), ("phone", "part", "isbn")),
}
KINDS = ("email", *RULES)

#: Characters on either side of a span in which context words count, and what one is worth.
NEARBY, WORTH = 40, 0.2
#: Spans with a lower score are dropped. Confirmed e-mail, IP, card and phone spans never get that low.
LEAST_SCORE = 0.4


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ signs."""
    taken, at = 0, text.find("@")
    while at >= 0:
        before = text[taken:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        taken = at + 1
        if local and (domain := _DOMAIN.match(text, at + 1)):
            taken = domain.end()
            yield at - local, taken
        at = text.find("@", taken)


def _score(text: str, start: int, end: int, rule: Rule) -> float:
    near = (text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY]).lower()
    has = lambda words: any(re.search(rf"\b{word}\b", near) for word in words)
    return round(min(1.0, rule.score + WORTH * (has(rule.words) - has(rule.against))), 2)


def find_spans(text: str | None) -> list[Span]:
    """All spans of personal data in a text, by start and then by the order of :data:`KINDS`."""
    if not text:
        return []
    spans = [Span("email", start, end, 0.9) for start, end in _emails(text)]
    for kind, rule in RULES.items():
        places = (_accounts(rule.pattern, text) if kind == "iban" else
                  (match.span() for match in rule.pattern.finditer(text) if rule.valid(match[0])))
        for start, end in places:
            if (score := _score(text, start, end, rule)) >= LEAST_SCORE:
                spans.append(Span(kind, start, end, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += text[at:span.start], f"[{span.kind.upper()}]"
        at = max(at, span.end)
    return "".join(out) + text[at:]


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans per row: ``<id_col>, spans``, an array of ``kind, start, end, score``.

    A NULL or empty text has none. Repeated rows are each returned; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            found = [[span._asdict() for span in find_spans(text.as_py())] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=["id", "spans"])

    rows = documents.select(documents[id_col].alias("id"), documents[text_col].cast("string").alias("text"))
    ident = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(find, f"id {ident}, spans array<struct<kind string, start int, end int, score double>>")
            .withColumnRenamed("id", id_col))


def redact_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with every span of personal data in ``text_col`` replaced by its kind in brackets.

    All other columns and rows stay as they are; a NULL text stays NULL.
    """

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda text: text if text is None else redact(text, find_spans(text)))

    return documents.withColumn(text_col, clean(documents[text_col]))
