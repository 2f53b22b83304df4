"""Test the PII parsers against reference regexes. All addresses, numbers and credentials here are synthetic."""

import random
import re

import pytest

from stagewise.llm import queries
from stagewise.llm.pii import find_spans, mask_personal_data
from tests.llm.samples import corpus, sha256, read_texts_by_id
from tests.support.compare import assert_same_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in (re.finditer(pattern, text) if re.search("[@0-9]", text) else ())
        if is_valid(match[0])
    ]


def test_query_matches_reference_regexes(spark, corpus_dir):
    expected = []
    for doc_id, text in read_texts_by_id(corpus_dir).items():
        spans = find_pii_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_same_rows(
        queries.personal_data_spans(spark, corpus_dir).drop("spans"), expected
    )


def test_parsers_match_reference_regexes_on_random_input():
    rng, seen_kinds = random.Random(3), set()
    fragments = [
        *"@@..--++  ()aZé😀_\n",
        *"0123456789",
        "1.",
        "25.",
        "256.",
        "000.",
        "4111",
        "1111 ",
        "b.c",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        expected = find_pii_spans(text)
        assert [
            span for span in find_spans(text) if span.kind in PATTERNS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("ask bo.b [AT] example.org.", [("spelled_email", "bo.b [AT] example.org")]),
        ("Tel.: (030) 555 0100, ok", [("local_phone", "(030) 555 0100")]),
        ("ftp://bob:s3cret@host/x", [("login", "bob:s3cret")]),
        (
            "IBAN: DE89 3704 0044 0532 0130 00 is mine",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "Account no. 12-345678; SSN 000-12-3456",
            [("account", "12-345678"), ("account", "000-12-3456")],
        ),
        (
            'auth_token = "abcdefgh" and password: hunter2.',
            [("secret", "abcdefgh"), ("secret", "hunter2")],
        ),
        (
            "IBAN DE88 3704 0044 0532 0130 00, hotel 5550100, account of 1066, the secret: patience",
            [],
        ),
        ("https://example.org:8080/a, version 2.0, token", []),
    ],
)
def test_detects_pii_from_context_cues(text, found):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_spans(text)
    ] == found


@pytest.mark.parametrize(
    "unit",
    ["7", "1.", "a@", "+1 ", "token=", "tel ", "a://", "iban ", "acct-", " (at) "],
)
def test_scans_repeated_anchors_in_linear_time(unit):
    class ReadCountingStr(str):
        reads = 0

        def __getitem__(self, key):
            ReadCountingStr.reads += 1
            return super().__getitem__(key)

    text = ReadCountingStr(unit * 3_000)
    find_spans(text)
    assert ReadCountingStr.reads < 30 * len(text)


def test_masking_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    docs = corpus(
        spark, ["é ann@10.0.0.1, call +44 20 7946 0000.", "nothing here", None]
    )
    masked_df = mask_personal_data(docs, "n_chars").select("doc_id", "text", "n_chars")
    assert_same_rows(
        masked_df,
        [(0, "é [EMAIL], call [PHONE].", 24), (1, "nothing here", 12), (2, None, None)],
    )
