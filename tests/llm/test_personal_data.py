"""Spans equal those of the plain patterns, checked by their rules; context decides doubtful kinds."""

import random
import re

from worklens.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    valid = {"email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
             "card": lambda t: 14 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and luhn(d),
             "phone": lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15}
    return sorted((m.start(), list(PATTERNS).index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid[k](m[0]))


def test_against_plain_patterns():
    rng = random.Random(11)
    # Made-up fragments of addresses and numbers.
    parts = ["a@b.co", "x@y", "@", ".", "..", "1.2.3.4", "300.1.1.1", "001.2.03.4", "4918187128635271", "4918 1871-2863 5271", "+1 (578) 555-6437",
             "+", "-", " ", "  ", "5", "12", "é", "tel", "+49", "isbn ", "version ", "-a.b", "%", "\n", "0000000000000000"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        got = [(s.start, pd.KINDS.index(s.kind), s.end) for s in pd.find_spans(text) if s.kind in PATTERNS]
        assert got == plain(text), text


def test_added_kinds():
    # Made-up account and security numbers; the first account passes its check digits.
    assert [s.kind for s in pd.find_spans("pay to GB82 WEST 1234 5698 7654 32 now") if s.kind == "iban"] == ["iban"]
    assert not [s for s in pd.find_spans("pay to GB83 WEST 1234 5698 7654 32 now") if s.kind == "iban"]
    assert [s.kind for s in pd.find_spans("my SSN is 123-45-6789.")] == ["ssn"]
    assert pd.find_spans("part 123-45-6789 fits") == []
    near, far = pd.find_spans("mail server 10.0.0.1"), pd.find_spans("release 10.0.0.1")
    assert near[0].score > far[0].score


def test_accounts_end_where_their_numbers_do():
    # Example account numbers from public documentation, in made-up sentences.
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "SE45 5000 0000 0583 9825 7466",
                "PL61 1090 1014 0000 0712 1981 2874", "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    for account in accounts + [a.replace(" ", "") for a in accounts]:
        for after in ("", " BIC CAIXESBB", " 250 EUR", " 1250.00", " BANK", " A", " TRANSFER NOW", ", BIC", " " + accounts[0]):
            text = "pay " + account + after
            found = [text[s.start:s.end] for s in pd.find_spans(text) if s.kind == "iban"]
            assert found == [account] + [accounts[0]] * (after[1:] == accounts[0]), text
    assert not [s for s in pd.find_spans("XX00BE68539007547034 BIC") if s.kind == "iban"]


def test_long_runs_take_linear_time():
    for text in ("7" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" + " " * 300_000, "A-" * 150_000, "a@" * 100_000, "AB12 " * 60_000, "AB12" * 75_000):
        pd.find_spans(text)


def test_documents(spark, odd_documents):
    rows = odd_documents.select("doc_id", "text", "label").union(spark.createDataFrame([(50, "Write to a.b@c.example, +1 578 555 6437", "z")]))
    found = {r.doc_id: [s.kind for s in r.spans] for r in pd.find_personal_data(rows).collect()}
    assert found.pop(50) == ["email", "phone"] and not any(found.values())
    clean = {r.doc_id: r for r in pd.redact_personal_data(rows).collect()}
    assert clean[50].text == "Write to [EMAIL], [PHONE]" and clean[50].label == "z" and clean[1].text is None
    assert pd.redact_personal_data(rows).count() == rows.count()
    assert pd.find_personal_data(rows.limit(0)).count() == 0
    assert pd.redact("ab 1 cd", [pd.Span("x", 0, 4, 1.0), pd.Span("y", 3, 5, 1.0)]) == "[X]cd"
