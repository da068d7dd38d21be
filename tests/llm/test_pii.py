"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from annalake.llm.jobs import personal_data
from annalake.llm.pii import PATTERN_KINDS, drop_pii, find_pii, mask_pii
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_documents,
    get_executed_plan,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_anchor_search_matches_full_text_regex_scan(spark):
    rng = random.Random(4)
    parts = [
        *"@@...++--  ()_aZé😀\n٣",
        "1",
        "0",
        "25",
        "256",
        "007",
        "4242",
        "1.2",
        "b.c",
        "+1 ",
        "4242424242424242",
    ]
    rows = [
        (id_, "".join(rng.choices(parts, k=rng.randrange(60)))) for id_ in range(6000)
    ] + make_edge_case_documents("a@b.c@d.e")
    result_df = find_pii(documents(spark, rows)).selectExpr(
        "doc_id", f"filter(spans, s -> s.kind IN {PATTERN_KINDS})"
    )
    expected = [(id_, find_reference_spans(text)) for id_, text in rows]
    assert to_multiset(result_df) == to_multiset(expected)
    assert {kind for _, spans in expected for kind, *_ in spans} == set(PATTERN_KINDS)


def test_masks_pii_by_pattern_scheme_and_context_keyword(spark):
    masked_by_text = {
        "😀 ann@example.com, 10.0.0.1": "😀 [EMAIL], [IP]",
        "+4242 4242 4242 42 now": "[PHONE] now",
        "see https://ann:s3cret@localhost/x": "see https://[LOGIN]@localhost/x",
        "Tel: (020) 555-0100.": "Tel: [LOCAL_PHONE].",
        "IBAN GB82 WEST 1234 5698 7654 32 OR CASH": "IBAN [IBAN] OR CASH",
        "account no. 12345678, SSN 123-45-6789": "account no. [ACCOUNT], SSN [SSN]",
        'db_password = "made-up-1234"': 'db_password = "[SECRET]"',
        "x" * 2_000_000 + " bob@example.org": "x" * 2_000_000 + " [EMAIL]",
    }
    clean_texts = [
        "version 4.0. of 1.2.3.256 costs 4242424242424243",
        "hotel 5550100 has a secret: patience, and an account of 1066",
        "IBAN GB83 WEST 1234 5698 7654 33, SSN 000-12-3456, https://example.com:8080/a@b",
        "9" * 10_000 + ".1.1.1",
    ]
    cases = [*masked_by_text.items(), *zip(clean_texts, clean_texts), (None, "")]
    masked_df = mask_pii(
        documents(spark, [(id_, text) for id_, (text, _) in enumerate(cases)])
    )
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]


def test_personal_data_job_counts_and_hashes_spans(spark, sample):
    text_by_id = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in personal_data(spark, sample).collect():
        spans = find_reference_spans(text_by_id.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not text_by_id


def test_empty_input(spark):
    assert mask_pii(documents(spark, [])).isEmpty()


def test_drop_pii_preserves_all_rows_and_columns(spark):
    # The email address is synthetic.
    clean_rows = [(1, None), (2, ""), (None, "nothing here")]
    pii_row = (3, "write to\nann@example.org é")
    masked_df = drop_pii(documents(spark, [*clean_rows, pii_row, pii_row]))
    expected_df = documents(spark, [*clean_rows, *[(3, "write to\n[EMAIL] é")] * 2])
    assert masked_df.dtypes == expected_df.dtypes
    assert to_multiset(masked_df) == to_multiset(expected_df)
    assert get_executed_plan(masked_df).count("masked_or_null(") == 1
    assert drop_pii(documents(spark, [])).isEmpty()
