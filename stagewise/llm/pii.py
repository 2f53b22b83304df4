"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at-signs, digits, URL schemes and keywords such as ``IBAN``
or ``password``. A small parser expands each anchor to the exact match boundaries and validates the match. The
search for each PII kind resumes where its parser stopped, so runtime is linear in the length of any text.

Supported PII kinds, in output order:

- ``email``: ``local@domain.tld``;
- ``ip``: four dot-separated numbers of at most 255;
- ``card``: 13 to 19 digits, grouped by single spaces or hyphens, that pass the Luhn check;
- ``phone``: a plus sign and 9 to 15 digits;
- ``spelled_email``: an address obfuscated with ``[at]`` or ``(at)``;
- ``local_phone``: 7 to 15 digits after a keyword such as ``tel:``;
- ``login``: the ``user:password`` of a URL;
- ``iban``: a bank account number with valid check digits, after the ``IBAN`` keyword;
- ``account``: an identifier with six or more digits after a keyword such as ``account no.`` or ``passport``;
- ``secret``: the value assigned to a key such as ``password`` or ``token``, unless it is a plain word.
"""

import string
from collections.abc import Callable, Container, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, struct

from stagewise.llm.corpus import clean_text, select_texts
from stagewise.llm.tasks import Columns, map_slices, ship_library

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_LOCAL_PART_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("._~%!$&*+=:-")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("._~%!$&*+=/#@^-")
_QUOTES_AND_BLANKS = frozenset("\"' \t")
_KEYWORD_SEPARATORS = _QUOTES_AND_BLANKS | frozenset(".:=#")


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _Match(NamedTuple):
    """A candidate match. The search for its kind resumes after it even if it fails validation."""

    start: int
    end: int
    valid: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (kind, start, end), ordered by kind as listed above, then start.

    Spans of the same kind are leftmost matches and never overlap; spans of different kinds may. Rows are scanned
    independently, so null ids and duplicate rows are preserved. A null or empty text has no spans.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "spans": [find_spans(text) for text in batch["text"].to_pylist()],
        }

    return map_slices(
        select_texts(docs),
        scan_batch,
        "doc_id long, spans array<struct<kind string, start int, end int>>",
    )


def mask_personal_data(docs: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``; overlapping spans share one.

    All rows and columns are preserved, and texts without PII, including nulls, are unchanged. For modified
    texts, ``length_column`` is set to the new length in code points.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("string")
    def mask_udf(texts: pa.Array) -> pa.Array:
        return pa.array([_mask_text(text.as_py()) for text in texts], pa.string())

    masked_df = docs.select(
        struct("*").alias("row"), mask_udf(clean_text()).alias("masked")
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if length_column:
        row = row.withField(
            length_column, coalesce(length("masked"), col("row")[length_column])
        )
    return masked_df.select(row.alias("row")).select("row.*")


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in _DETECTORS}
    resume_offsets = dict.fromkeys(_DETECTORS, 0)
    for kind, start, end in _find_anchors(text):
        if start >= resume_offsets[kind] and (
            match := _DETECTORS[kind].parse(text, start, end, resume_offsets[kind])
        ):
            resume_offsets[kind] = match.end
            if match.valid:
                spans_by_kind[kind].append(Span(kind, match.start, match.end))
    return [span for spans in spans_by_kind.values() for span in spans]


def _mask_text(text: str) -> str | None:
    """Return the text with PII spans replaced by placeholders, or None if it contains no PII."""
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if parts else None


def _find_anchors(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) per anchor and candidate kind. Keywords match case-insensitively, as whole words."""
    for last_index, (anchor, kinds) in _build_automaton().iter(
        text.encode().lower().decode()
    ):
        start = last_index + 1 - len(anchor)
        end = last_index + 1
        if anchor[0].isalpha() and (
            text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
        ):
            continue
        for kind in kinds:
            yield kind, start, end


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {
        anchor for detector in _DETECTORS.values() for anchor in detector.anchors
    }:
        automaton.add_word(
            anchor,
            (
                anchor,
                [
                    kind
                    for kind, detector in _DETECTORS.items()
                    if anchor in detector.anchors
                ],
            ),
        )
    automaton.make_automaton()
    return automaton


def _scan_forward(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: Container[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: Container[str], separators: str, most: int = -1
) -> tuple[list[str], int]:
    """Return runs of allowed characters delimited by single separators, and the end offset of the last run."""
    groups, end = [], pos
    while (
        len(groups) != most and (group_end := _scan_forward(text, pos, allowed)) > pos
    ):
        groups.append(text[pos:group_end])
        end, pos = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _parse_email(text: str, start: int, end: int, floor: int) -> _Match | None:
    match_start = _scan_backward(text, start, _LOCAL_PART_CHARS, floor)
    labels, match_end = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (
        _Match(match_start, match_end, True)
        if match_start < start and len(labels) > 1
        else None
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> _Match | None:
    return _parse_email(
        text,
        _scan_backward(text, start, " ", floor),
        _scan_forward(text, end, " "),
        floor,
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> _Match:
    parts, match_end = _scan_groups(text, start, _DIGITS, ".", most=4)
    octets = [part.lstrip("0").zfill(3) for part in parts]
    return _Match(
        start,
        match_end,
        len(parts) == 4 and all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> _Match:
    groups, match_end = _scan_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return _Match(start, match_end, 13 <= len(digits) <= 19 and _passes_luhn(digits))


def _passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _parse_international_phone(text: str, start: int, end: int, floor: int) -> _Match:
    return _parse_phone_digits(text, start + 1, least_digits=9)._replace(start=start)


def _parse_local_phone(text: str, start: int, end: int, floor: int) -> _Match:
    return _parse_phone_digits(text, _find_value_start(text, end), least_digits=7)


def _parse_phone_digits(text: str, match_start: int, least_digits: int) -> _Match:
    match_end = _scan_backward(
        text, _scan_forward(text, match_start, _PHONE_CHARS), " ().-", match_start
    )
    return _Match(
        match_start,
        match_end,
        least_digits <= _count_digits(text[match_start:match_end]) <= 15,
    )


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> _Match | None:
    match_end = _scan_forward(text, end, _USER_INFO_CHARS)
    return (
        _Match(end, match_end, ":" in text[end : match_end - 1])
        if text.startswith("@", match_end)
        else None
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> _Match | None:
    """Match the longest prefix of groups that forms a valid IBAN, since trailing groups may be ordinary words."""
    match_start = _find_value_start(text, end)
    groups, _ = _scan_groups(text, match_start, _ALPHANUMERIC, " ", most=9)
    for n_groups in range(len(groups), 0, -1):
        if _is_valid_iban("".join(groups[:n_groups])):
            return _Match(
                match_start, match_start + len(" ".join(groups[:n_groups])), True
            )
    return None


def _is_valid_iban(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return (
        int("".join(str(int(character, 36)) for character in code[4:] + code[:4])) % 97
        == 1
    )


def _parse_account_number(text: str, start: int, end: int, floor: int) -> _Match:
    match_start = _find_value_start(text, end)
    _, match_end = _scan_groups(text, match_start, _ALPHANUMERIC, "-/")
    return _Match(
        match_start, match_end, _count_digits(text[match_start:match_end]) >= 6
    )


def _parse_secret(text: str, start: int, end: int, floor: int) -> _Match | None:
    operator_pos = _scan_forward(text, end, _QUOTES_AND_BLANKS)
    if not text.startswith(("=", ":"), operator_pos):
        return None
    match_start = _scan_forward(text, operator_pos + 1, _QUOTES_AND_BLANKS)
    match_end = _scan_backward(
        text, _scan_forward(text, match_start, _SECRET_CHARS), ".", match_start
    )
    return _Match(
        match_start,
        match_end,
        match_end - match_start >= 6
        and (
            text[match_start - 1] in "\"'" or not text[match_start:match_end].isalpha()
        ),
    )


def _find_value_start(text: str, pos: int) -> int:
    """Return the offset of the value after a keyword, skipping separators and an optional label such as "no"."""
    pos = _scan_forward(text, pos, _KEYWORD_SEPARATORS)
    word_end = _scan_forward(text, pos, _ALPHANUMERIC)
    return (
        _scan_forward(text, word_end, _KEYWORD_SEPARATORS)
        if text[pos:word_end].lower() in ("no", "nr", "number", "id")
        else pos
    )


def _count_digits(text: str) -> int:
    return sum(character in _DIGITS for character in text)


class _Detector(NamedTuple):
    """Anchors and parser for a PII kind. ``parse`` takes the text, anchor start and end, and minimum start offset."""

    anchors: list[str]
    parse: Callable[[str, int, int, int], _Match | None]


_DETECTORS = {
    "email": _Detector(["@"], _parse_email),
    "ip": _Detector(list(string.digits), _parse_ip),
    "card": _Detector(list(string.digits), _parse_card),
    "phone": _Detector(
        [f"+{digit}" for digit in string.digits], _parse_international_phone
    ),
    "spelled_email": _Detector(["[at]", "(at)"], _parse_obfuscated_email),
    "local_phone": _Detector(
        ["tel", "phone", "telephone", "telefon", "mobile", "fax"], _parse_local_phone
    ),
    "login": _Detector(["://"], _parse_url_credentials),
    "iban": _Detector(["iban"], _parse_iban),
    "account": _Detector(
        ["account", "acct", "konto", "compte", "cuenta", "passport", "ssn"],
        _parse_account_number,
    ),
    "secret": _Detector(
        ["password", "passwd", "secret", "token", "api_key", "apikey", "access_key"],
        _parse_secret,
    ),
}
