"""Very long texts full of matches.  All personal data and notices are made up for the tests."""

import re
import time

from checkoutlens.llm import licenses, personal_data

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(digits[::-1])) % 10 == 0


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_personal_data_in_texts_of_a_million_characters(spark):
    rows = [(0, "12, " * 250_000), (1, "a.b@c.org 10.0.0.1; +1 443 555 5793, 4111-1111 1111 1111. " * 17_000), (2, "1234 5678-9012 345 x 300.1.1.1 " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    began = time.monotonic()
    got = {r.doc_id: r.found for r in personal_data.strict_spans(docs).selectExpr("doc_id", "transform(base, s -> concat_ws(':', s.kind, s.start, s.end)) as found").collect()}
    assert time.monotonic() - began < 90
    for i, text in rows:
        want = [f"{kind}:{m.start()}:{m.end()}" for kind, p in BASE.items() for m in re.finditer(p, text) if _valid(kind, m[0])]
        assert got[i] == want, i


def test_licenses_in_a_text_of_a_million_characters():
    notice = "licensed under the apache license, version 2.0. released under the mit license.\n"
    ordered = licenses.rules()
    one = licenses.detect(notice, ordered)
    began = time.monotonic()
    many = licenses.detect(notice * 12_500, ordered)
    assert time.monotonic() - began < 60
    assert many == [(s + i * len(notice), e + i * len(notice), label, p) for i in range(12_500) for s, e, label, p in one]
