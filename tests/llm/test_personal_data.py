"""Personal data: spans against a plain version on random texts, fields that must not be trusted, and very many matches."""

import random
import re

import pytest
from pyspark.sql import functions as F

from churnlake.llm import pii

# what each kind looks like, and which matches count
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_base_spans_equal_a_plain_version(spark):
    chance = random.Random(7)
    # made-up fragments of addresses, numbers and signs
    parts = ["me@a.bc", "@", ".", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-456", "+1", " ", "é\U0001f600", "x", "7", "-", "﻿", "a.b@c", "ref: 5"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(25))) for _ in range(500)]
    found = {r.doc_id: r for r in pii.find_identifiers(table(spark, texts)).collect()}
    clean = {r.doc_id: r.text for r in pii.redact(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        marks = []
        for kind, (pattern, counts) in PLAIN.items():
            want = [(m.start(), m.end(), m.group()) for m in re.finditer(pattern, text) if counts(m.group())]
            assert [tuple(s) for s in found[i][kind]] == want, (kind, text)
            marks += [(s, e, f"[{kind.upper()}]") for s, e, _ in want]
        assert not found[i].field
        new, at = "", 0
        for start, end, mark in sorted(marks):
            new += text[at:start] + mark if start >= at else ""
            at = max(at, end)
        assert clean[i] == new + text[at:]


@pytest.mark.parametrize("share", [3, 5, 6])
def test_a_field_does_not_confirm_itself(spark, share):
    # made-up references, of which some are addresses; two fields hold the same values
    values = [f"me{i}@mail.example.com" if i % 10 < share else f"page{i}" for i in range(200)]
    texts = [f"{name}: {v} ." for v in values for name in ("ref", "see")]
    assert pii.trusted_fields(table(spark, texts)).count() == 0
    assert pii.redact(table(spark, texts)).where(F.contains("text", F.lit("page"))).count() == 2 * 20 * (10 - share)


def test_very_many_matches_in_one_text(spark):
    key = "token=" + "ab12" * 6
    text = "﻿" + " ".join([f"{key}{i} 10.0.0.1 é" for i in range(50_000)])
    rows = table(spark, [text])
    found = pii.find_identifiers(rows).select(F.size("ip").alias("ip"), F.size("field").alias("field"), F.element_at("ip", -1)["end"].alias("end")).first()
    assert tuple(found) == (50_000, 50_000, len(text) - 2)
    assert pii.redact(rows).first().text == "﻿" + " ".join(["token=[FIELD] [IP] é"] * 50_000)
