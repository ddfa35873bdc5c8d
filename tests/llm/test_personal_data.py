"""Spans against the plain patterns, run one by one, and the added kinds. All data here is made up."""

from __future__ import annotations

import hashlib
import os
import re

from marquee.llm.personal_data import find_spans, luhn, mod_97, personal_data, personal_data_report

BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
#: Made up for the test.
TEXTS = ["", "a@b a@b.c@d.e.f x@y..z q@-.-", "@a.b a@@b.c", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255 1.2.3", "x4111 1111-1111 1111 4111111111111112",
         "+1 (132) 555-1352. +12 +1234567890123456 ++49 30 1234567-", "é 4111111111111111@mail.example.com", "1" * 5000, "a" * 5000 + "@",
         "9.9.9." + "0" * 5000 + "7", "+1 " + "(" * 500, "4" + " 1" * 15, "4" + "-1" * 15, "+1 3 2 5 5 5 1 3 5 2"]


def _plain(text):
    out = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p[-4:]) > 255 or p[:-4].strip("0") for p in m[0].split("."))
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 10 <= len(digits) <= 15):
                continue
            out.append((m.start(), order, m.end(), kind))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(out))


def test_base_spans_equal_the_patterns(spark, odd):
    for text in TEXTS:
        got = ",".join(f"{k}:{a}:{b}" for a, b, k, _ in find_spans(text) if k in BASE)
        assert got == _plain(text), text[:60]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    rows = personal_data_report(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        want = _plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [want.count(k + ":") for k in BASE]


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82 WEST 1234 5698 7654 32") and not mod_97("GB83 WEST 1234 5698 7654 32")
    assert [s[2] for s in find_spans("account GB82 WEST 1234 5698 7654 32.")] == ["iban"]
    assert find_spans("part 123-45-6789") == []
    assert [s[2:] for s in find_spans("SSN 123-45-6789")] == [("ssn", 0.6)]
    assert find_spans("card 4111111111111111")[0][3] > find_spans("item 4111111111111111")[0][3]


def test_account_numbers_end_where_their_country_says():
    # Published sample numbers, not accounts.
    for iban in ("BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874",
                 "DE89 3704 0044 0532 0130 00", "BE68539007547034"):
        for after in ("", " BIC GEBABEBB", " EUR", " 12", " CODE 1", " and"):
            assert [s[:2] for s in find_spans(iban + after) if s[2] == "iban"] == [(0, len(iban))], iban + after
        assert len([s for s in find_spans(f"{iban} {iban}") if s[2] == "iban"]) == 2
        assert not [s for s in find_spans(iban + "0") if s[2] == "iban"]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "x"), (1, "a@b.c", "x"), (1, "a@b.c", "x")], "doc_id long, text string, spans string")
    assert [len(r.spans) for r in personal_data(docs).collect()] == [0, 1, 1]
    assert personal_data(docs.limit(0)).count() == 0
