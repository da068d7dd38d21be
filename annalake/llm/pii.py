"""PII detection and masking using anchor-based parsing.

A single Aho-Corasick pass over each text finds the few positions (anchors) where PII can occur: at-signs, digits,
plus signs before digits, URL schemes, and keywords such as "IBAN" or "password". A small parser for each anchor
type then determines the match boundaries and validates the value. The full text is never scanned with a regex.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annalake.llm.corpus import VALID_TEXT, replace_document_text, select_utf8_texts
from annalake.llm.words import rebatch_by_size

# PATTERN_KINDS are detected by format alone. The other kinds require a preceding URL scheme or context keyword.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "login", "local_phone", "iban", "account", "ssn", "secret")

SCHEMES = (
    "http",
    "https",
    "ftp",
    "ssh",
    "postgres",
    "postgresql",
    "mysql",
    "mongodb",
    "redis",
)

# Keywords that precede each kind of PII. Lowercase, uppercase, capitalized and title-case forms all match.
CONTEXT_KEYWORDS = {
    "local_phone": ("tel", "phone", "telephone", "mobile", "fax"),
    "iban": ("iban",),
    "account": ("account", "acct"),
    "ssn": ("ssn", "social security"),
    "secret": (
        "password",
        "passwd",
        "secret",
        "token",
        "api key",
        "api_key",
        "apikey",
        "access_key",
        "secret_key",
    ),
}

Span = tuple[str, int, int]

# A parser takes the text, the anchor's start and end, and the end of the previous match of the same kind. It
# returns (start, end, is_valid), or None if nothing matches. An invalid match still consumes its characters.
Match = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Match | None]

_CASE_VARIANTS = (str.lower, str.upper, str.capitalize, str.title)
_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_AND_PASSWORD = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@[\w\[])")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Separator allowed between a context keyword and its number.
_KEYWORD_SEPARATOR = r"(?i: number| no\.?|\.)?[ :#=]{1,4}"

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"


def find_pii(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then by ``KINDS``
    order. Spans of the same kind never overlap, but spans of different kinds may.

    * ``email``; ``ip``: four octets up to 255; ``card``: 14 to 19 digits that pass the Luhn check; ``phone``:
      a plus sign and 10 to 15 digits. Only the longest match is validated, never a substring of it.
    * ``login``: the username and password in a URL.
    * After one of the ``CONTEXT_KEYWORDS``: ``local_phone``, 7 to 15 digits; ``iban``, with a valid checksum;
      ``account``, 6 to 20 digits; ``ssn``; and ``secret``, an assigned value of 8 or more characters that
      contains a digit.

    Null or empty text has no spans. Rows are processed independently, so null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return (
        select_utf8_texts(documents)
        .drop("text_hash")
        .mapInArrow(partial(_scan_batches, False), _SPANS_SCHEMA)
    )


def mask_pii(documents: DataFrame) -> DataFrame:
    """Return the ``find_pii`` output plus ``text``, with each span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the kind of the first span.
    """
    return (
        select_utf8_texts(documents)
        .drop("text_hash")
        .mapInArrow(partial(_scan_batches, True), f"{_SPANS_SCHEMA}, text string")
    )


def drop_pii(documents: DataFrame) -> DataFrame:
    """Mask the text as in ``mask_pii``, preserving all rows and columns of ``documents``.

    Text without PII, including null text, is unchanged. Only the text column is sent to Python workers.
    """

    @F.arrow_udf("string")
    def mask_or_null(texts: pa.Array) -> pa.Array:
        automaton = _build_anchor_automaton()
        py_texts = (text.as_py() for text in texts)
        return pa.array(
            (
                (
                    _mask_spans(text, spans)
                    if (spans := _find_spans(automaton, text))
                    else None
                )
                for text in py_texts
            ),
            "string",
        )

    masked = F.coalesce(mask_or_null(F.expr(VALID_TEXT)), "text")
    return replace_document_text(
        documents.select(F.struct("*").alias("document"), masked.alias("masked")),
        "masked",
    )


def _scan_batches(
    masking: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = _build_anchor_automaton()
    for batch in rebatch_by_size(batches):
        texts = batch["text"].to_pylist()
        spans = [_find_spans(automaton, text) for text in texts]
        masked = (
            {"text": pa.array(map(_mask_spans, texts, spans), pa.string())}
            if masking
            else {}
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(_SPAN_TYPE))}
            | masked
        )


def _find_spans(automaton: ahocorasick.Automaton, text: str) -> list[Span]:
    spans = []
    last_match_end = dict.fromkeys(KINDS, 0)
    for last_index, (length, parsers) in automaton.iter(text):
        start = last_index + 1 - length
        for kind, parse in parsers:
            if start >= last_match_end[kind] and (
                match := parse(text, start, last_index + 1, last_match_end[kind])
            ):
                match_start, last_match_end[kind], is_valid = match
                if is_valid:
                    spans.append((kind, match_start, last_match_end[kind]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_anchor_automaton() -> ahocorasick.Automaton:
    keyword_parsers = {
        "local_phone": _make_keyword_parser(
            _KEYWORD_SEPARATOR + r"(\(?[0-9](?:[ ().-]{0,2}[0-9])++)",
            partial(_has_digit_count, 7, 15),
        ),
        "iban": _make_iban_parser(
            re.compile(_KEYWORD_SEPARATOR + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
        ),
        "account": _make_keyword_parser(
            _KEYWORD_SEPARATOR + r"([0-9](?:[ -]?[0-9])++)(?!\w)",
            partial(_has_digit_count, 6, 20),
        ),
        "ssn": _make_keyword_parser(
            _KEYWORD_SEPARATOR
            + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9])",
            bool,
        ),
        "secret": _make_keyword_parser(
            r"""["']? ?[:=] ?["']?([^\s"',;]{8,}+)""", re.compile(r"[0-9]").search
        ),
    }
    rules = [
        ("email", _parse_email, ["@"]),
        ("ip", _parse_ip, [f"{digit}." for digit in string.digits]),
        (
            "card",
            _make_pattern_parser(_GROUPED_DIGITS, _passes_luhn_check),
            string.digits,
        ),
        (
            "phone",
            _make_pattern_parser(
                _INTERNATIONAL_PHONE, partial(_has_digit_count, 10, 15)
            ),
            [f"+{digit}" for digit in string.digits],
        ),
        ("login", _parse_login, [f"{scheme}://" for scheme in SCHEMES]),
        *(
            (kind, keyword_parsers[kind], keywords)
            for kind, keywords in CONTEXT_KEYWORDS.items()
        ),
    ]
    parsers_by_anchor = defaultdict(list)
    for kind, parse, anchors in rules:
        for anchor in {
            convert_case(anchor)
            for anchor in anchors
            for convert_case in _CASE_VARIANTS
        }:
            parsers_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str] | str
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _parse_email(text: str, start: int, end: int, floor: int) -> Match | None:
    match_start = _find_run_start(text, start, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, end)
    return (match_start, domain.end(), True) if domain and match_start < start else None


def _parse_ip(text: str, start: int, end: int, floor: int) -> Match | None:
    match = _DOTTED_QUAD.match(text, _find_run_start(text, start, floor, string.digits))
    return match and (
        *match.span(),
        all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")),
    )


def _parse_login(text: str, start: int, end: int, floor: int) -> Match | None:
    match = _USER_AND_PASSWORD.match(text, end)
    return match and (*match.span(), True)


def _make_pattern_parser(regex: re.Pattern, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for values that start at their anchor."""

    def parse(text: str, start: int, end: int, floor: int) -> Match | None:
        match = regex.match(text, start)
        return match and (*match.span(), is_valid(match[0]))

    return parse


def _make_keyword_parser(pattern: str, is_valid: Callable[[str], object]) -> Parser:
    """Build a parser for values that follow a context keyword. The keyword must not be a suffix of a longer word."""
    regex = re.compile(pattern)

    def parse(text: str, start: int, end: int, floor: int) -> Match | None:
        match = None if text[start - 1 : start].isalpha() else regex.match(text, end)
        return match and (*match.span(1), bool(is_valid(match[1])))

    return parse


def _make_iban_parser(regex: re.Pattern) -> Parser:
    """Build an IBAN parser. Digits or capitals may follow after a space, so the checksum determines the end."""

    def parse(text: str, start: int, end: int, floor: int) -> Match | None:
        match = regex.match(text, end)
        value = match[1] if match else ""
        while len(compact := value.replace(" ", "")) >= 15:
            if (
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            ):
                return match.start(1), match.start(1) + len(value), True
            value = value.rpartition(" ")[0]
        return None

    return parse


def _has_digit_count(fewest: int, most: int, value: str) -> bool:
    return fewest <= len(_NOT_DIGIT.sub("", value)) <= most


def _passes_luhn_check(value: str) -> bool:
    if not _has_digit_count(14, 19, value):
        return False
    digits = [int(digit) for digit in reversed(_NOT_DIGIT.sub("", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
