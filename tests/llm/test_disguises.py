"""Disguised personal data. All names, addresses and numbers here are made up for the tests."""

import random

from orderlens.llm import personal_data
from orderlens.llm.disguises import disguises

HARMLESS = [
    "we met at the station and the dot on the map was wrong",
    "look at example.org for the rules",
    "at noon. Then 12 people left",
    "version 1.2.3.4 was out on 2024-05-06 10:20:30",
    "order 1000 200 300 came to 12.50",
    "the point at issue is the point at which we stop",
    "pages 100 - 200 and 300 - 400",
]


def _made_up_mention(rng: random.Random) -> tuple[str, str]:
    name, host = rng.choice(["jane.doe", "max", "ana_lopez", "li-wei"]), rng.choice(["example", "mail-host", "firma"])
    at = rng.choice([" at ", " AT ", "(at)", " [at] ", " arroba "])
    dot = rng.choice([" dot ", "[.]", " (dot) ", " punkt "])
    octets = [str(rng.randrange(256)) for _ in range(4)]
    number = "".join(str(rng.randrange(10)) for _ in range(9))
    return rng.choice(
        [
            ("email", f"{name}{at}{host}{dot}org"),
            ("email", f"{name.replace('.', dot)}{at}{host}{dot}co{dot}uk"),
            ("ip", dot.join(octets)),
            ("card", rng.choice(["4111.1111.1111.1111", "5500/0000/0000/0004", "4012 - 8888 - 8888 - 1881"])),
            ("phone", f"plus 49 {number[:3]} {number[3:]}"),
        ]
    )


def _field(spark):
    return personal_data.learn(spark.createDataFrame([("call +1 (555) 010-9999 or write to a@b.org",)] * 50, "text string"))


def test_clear_forms_are_found_without_a_full_mention_and_harmless_text_is_left(spark):
    rng, field, right, expected, given = random.Random(5), _field(spark), 0, 0, 0
    for _ in range(400):
        before, after = rng.choice(HARMLESS), rng.choice(HARMLESS)
        kind, mention = _made_up_mention(rng)
        text = f"{before}; {mention}, {after}"
        start = len(before) + 2
        spans = {(personal_data.KINDS[k], a, b) for k, a, b, pattern in field.label(text) if not pattern}
        expected, given = expected + 1, given + len(spans)
        right += (kind, start, start + len(mention)) in spans
    assert right / expected >= 0.95, right / expected
    assert right / given >= 0.95, right / given
    assert all(not [s for s in field.label(t) if not s[3]] for t in HARMLESS)


def test_doubtful_forms_count_only_beside_a_mention_they_match(spark):
    field = _field(spark)
    assert field.label("ring 555 010 9999 today") == []
    text = "her number is +1 (555) 010-9999; ring 555 010 9999 today"
    assert [(text[a:b], pattern) for _, a, b, pattern in field.label(text)] == [("+1 (555) 010-9999", True), ("555 010 9999", False)]
    text = "jane@example.org, so write to jane at example.org, or look at example.org"
    assert [text[a:b] for _, a, b, _ in field.label(text)] == ["jane@example.org", "jane at example.org"]


def test_full_mentions_keep_their_spans_beside_disguises(spark):
    field, rng = _field(spark), random.Random(6)
    for _ in range(200):
        parts = [_made_up_mention(rng)[1] for _ in range(3)] + ["a@b.org", "10.0.0.1", "4111 1111 1111 1111", "+49 170 1234567", "12"]
        rng.shuffle(parts)
        text = rng.choice([" ", ", ", "\n"]).join(parts)
        base = sorted((k, a, b) for k, a, b in personal_data.pattern_spans(text))
        assert [s[:3] for s in field.label(text) if s[3]] == base


def test_disguises_of_odd_texts():
    assert disguises("") == disguises("@") == disguises(" at ") == []
    for unit in ("a dot ", "a at ", "1 ", "1.", "@ ", "x"):
        assert all(d.stop - d.start < 700 for d in disguises(unit * 30_000))


def test_redaction_covers_disguises(spark):
    docs = spark.createDataFrame([(1, "write to jane at example dot org")], "doc_id long, text string")
    assert personal_data.redact(docs).first()["text"] == "write to [EMAIL]"
