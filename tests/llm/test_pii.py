"""Personal-data spans against the plain regular expressions, and learned spans on made-up texts."""

import hashlib
import random
import re

from scrubline.llm import pii
from scrubline.sources.tables import read_table


def plain_base(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)]
        if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], pii.BASE_KINDS.index(s[0])))


def test_fixed_kinds_match_the_plain_patterns():
    rng = random.Random(5)
    pieces = [*"@.-+ 0123_%é(", "a@b.co", "4111 1111 1111 1111", "10.0.0.255", "+1 (605) 555-0100", "x", "1.2.3", "@a-"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert pii.base_spans(text) == plain_base(text), text
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000, "+1" + " " * 300_000, "a@" * 150_000):
        pii.base_spans(text)


def test_labelers_find_more_and_leave_prose_alone(spark):
    # People, numbers and addresses are made up for the test.
    rows = [
        (1, "Dear Anna Miller, call 605-555-0142 or write to anna (at) example (dot) org."),
        (2, "Signed: Peter Jones, phone (605) 555-0143."),
        (3, "The Red House of North Town was built in 1910 by many hands."),
        (4, None),
        (4, ""),
        (None, "Mail x@example.org \U0001f600 y@example.org"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS spans", "2 AS id")
    found = [(r["id"], [(s["kind"], s["start"], s["end"]) for s in r["spans"]]) for r in pii.find_personal_data(docs).collect()]
    kinds = {i: [s[0] for s in spans] for i, spans in found if i in (1, 2, 3)}
    assert kinds == {1: ["name", "local_phone", "spelled_email"], 2: ["name", "local_phone"], 3: []}
    assert [spans for i, spans in found if i == 4] == [[], []]
    assert [spans for i, spans in found if i is None] == [[("email", 5, 18), ("email", 21, 34)]]
    texts = [r["text"] for r in pii.redact_personal_data(docs).collect()]
    assert texts[5] == "Mail [EMAIL] \U0001f600 [EMAIL]"
    assert texts[2:5] == [rows[2][1], None, ""]
    assert pii.redact_personal_data(docs).columns == docs.columns
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_redacting_overlapping_spans():
    assert pii.redact("call +1 2345", [("phone", 5, 12), ("card", 6, 12)]) == "call [PHONE]"


def test_query_reports_the_fixed_kinds_of_every_document(spark, small_dir):
    found = {r["doc_id"]: r for r in pii.personal_data_spans(spark, small_dir).collect()}
    docs = read_table(spark, small_dir, "documents").collect()
    assert len(found) == len(docs)
    for doc in docs:
        row, want = found[doc["doc_id"]], plain_base(doc["text"] or "")
        assert [row[f"n_{k}"] for k in pii.BASE_KINDS] == [sum(s[0] == k for s in want) for k in pii.BASE_KINDS]
        listed = ",".join(":".join(map(str, s)) for s in want)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row["spans"].split(","))
