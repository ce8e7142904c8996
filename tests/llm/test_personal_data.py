"""Tests for personal data (PII) detection. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

from cleansheet.llm.personal_data import (
    find_personal_data,
    passes_luhn,
    passes_mod_97,
    redact_personal_data,
)
from cleansheet.llm.queries import personal_data_report
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, make_corpus


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


_REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def _detect_spans(spark, texts):
    rows = collect_sorted_by_id(find_personal_data(make_corpus(spark, texts)))
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_report_matches_reference_rules_on_random_fragments(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@@...++--  ()aé😀\n",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.4",
        "b.c",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices([*fragments, " order "], k=60)) for _ in range(600)),
    ]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    report = personal_data_report(spark, str(tmp_path))

    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 5 + ["string"] * 2
    rows = collect_sorted_by_id(report)
    for row, text in zip(rows, texts, strict=True):
        spans_by_kind = {
            kind: [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in _REFERENCE_RULES.items()
        }
        serialised = ",".join(
            span for spans in spans_by_kind.values() for span in spans
        )
        assert row[1:6] == (
            *map(len, spans_by_kind.values()),
            hashlib.sha256(serialised.encode()).hexdigest(),
        ), text
        assert row.spans.startswith(serialised)
    assert all(sum(row[column] for row in rows) > 20 for column in range(1, 5))


def test_checksums_detect_single_digit_errors():
    for valid_number, passes_checksum in (
        ("4111111111111111", passes_luhn),
        ("GB82WEST12345698765432", passes_mod_97),
    ):
        assert passes_checksum(valid_number)
        for index in (
            index for index, char in enumerate(valid_number) if char.isdigit()
        ):
            assert not passes_checksum(
                f"{valid_number[:index]}{(int(valid_number[index]) + 1) % 10}{valid_number[index + 1 :]}"
            )


def test_detects_additional_pii_kinds_using_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "my Amex is 378282246310005": [("short_card", "378282246310005")],
        "it is 378282246310005": [],
        "card for order 378282246310005": [],
        "SSN: 078-05-1120": [("ssn", "078-05-1120")],
        "SSN: 666-05-1120": [],
        "Tel. (020) 7946-0958": [("local_phone", "(020) 7946-0958")],
        "call +44 (20) 7946-0958": [("phone", "+44 (20) 7946-0958")],
        "from 2001:db8::8a2e:370:7334 at 12:30:45": [
            ("ipv6", "2001:db8::8a2e:370:7334")
        ],
    }
    assert _detect_spans(spark, list(cases)) == list(cases.values())


def test_context_words_raise_and_lower_scores(spark):
    rows = collect_sorted_by_id(
        find_personal_data(
            make_corpus(spark, ["server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"])
        )
    )
    assert [row.spans[0].score for row in rows] == [1.0, 0.7, 0.5]


def test_detects_pii_after_very_long_tokens(spark):
    texts = [
        "a" * 1_000_000 + " @ x@example.com",
        "1" * 1_000_000 + ".2 and " + "0" * 5000 + "1.2.3.4",
    ]
    assert _detect_spans(spark, texts) == [
        [("email", "x@example.com")],
        [("ip", "0" * 5000 + "1.2.3.4")],
    ]


def test_redaction_covers_overlapping_spans(spark):
    texts = [
        "é write to x@10.0.0.1 or 4111111111111111",
        "dial +44 20 7946 0958.",
        None,
    ]
    redacted = [
        row.text
        for row in collect_sorted_by_id(redact_personal_data(make_corpus(spark, texts)))
    ]
    assert redacted == ["é write to <EMAIL> or <CARD>", "dial <PHONE>.", ""]


def test_returns_one_result_per_row_with_duplicate_or_null_ids(spark):
    rows = collect_sorted_by_id(
        find_personal_data(make_corpus(spark, ["a@b.c"] * 3, ids=[7, 7, None]))
    )
    assert [(row.doc_id, len(row.spans)) for row in rows] == [(7, 1), (7, 1), (None, 1)]
    assert find_personal_data(make_corpus(spark, [])).collect() == []


def test_iban_span_ends_at_country_specific_length(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "NO9386011117947",
        "ES9121000418450200051332",
    ]
    suffixes = [" BIC GEBABEBB", " 2500 EUR", " 1", f" {ibans[0].lower()}", ""]
    cases = {iban + suffix: [iban] for iban in ibans for suffix in suffixes}
    cases |= {" ".join(ibans): ibans, f"{ibans[2]}0": []}
    # Some of these digit sequences also pass the Luhn check, so they are reported as cards too.
    actual = [
        [value for kind, value in spans if kind != "card"]
        for spans in _detect_spans(spark, list(cases))
    ]
    assert actual == list(cases.values())
