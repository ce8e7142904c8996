"""Detect personal data (PII) using regex matching, checksum validation and context-word scoring."""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cleansheet.llm.documents import map_texts

Span = tuple[str, int, int, float]

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
)

_CONTEXT_CHARS = 40
_CONTEXT_BONUS = 0.35
_CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    {"invoice", "isbn", "order", "serial", "sku", "tracking", "version"}
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    Attributes:
        kind: The label assigned to matching spans.
        pattern: The regex that finds candidate spans, leftmost first and without overlaps.
        hint: An RE2 prefilter that must match every text that ``pattern`` matches. Other texts are not searched.
        score: The base score of a valid span, before context adjustments.
        context: Space-separated lower-case words that raise the score of a nearby span.
        confirm: Validates a candidate span. An invalid span is dropped without retrying a shorter match.
        skip: A regex to consume where ``pattern`` fails. It keeps the search linear on long non-matching runs.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool
    skip: str | None = None


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn check digit."""
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_card(shortest: int, longest: int, value: str) -> bool:
    digits = _extract_digits(value)
    return shortest <= len(digits) <= longest and passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_CARD_WORDS = "amex card credit debit mastercard payment visa karte carte tarjeta"
_PHONE_WORDS = "call cell fax mobile phone tel telephone telefon téléphone teléfono"
_HOST_WORDS = "address client host ip ipv server"
_EMAIL_LOCAL_PART = r"[A-Za-z0-9._%+-]+"

# IBAN lengths (ISO 13616), mapped to the countries that use them.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"{_EMAIL_LOCAL_PART}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "@",
        0.9,
        "email mail",
        skip=_EMAIL_LOCAL_PART,
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        r"[0-9]\.[0-9]",
        0.7,
        _HOST_WORDS,
        _is_ipv4,
        skip="[0-9]+",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        r"([0-9][ -]?){16}",
        0.8,
        _CARD_WORDS,
        partial(_is_card, 16, 19),
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, _PHONE_WORDS, _is_phone
    ),
)
"""Recognizers whose valid spans meet the default threshold in any context."""

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN})\b",
        r"[A-Z]{2}[0-9]{2}",
        0.65,
        "account bank iban transfer konto compte cuenta",
        passes_mod_97,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])+",
        r"([0-9][ -]?){13}",
        0.3,
        _CARD_WORDS,
        partial(_is_card, 13, 15),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"-[0-9]{2}-",
        0.3,
        "security social ssn taxpayer",
        _is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+])\(?[0-9][ ().0-9-]+[0-9]",
        r"[0-9]{2}",
        0.2,
        _PHONE_WORDS,
        _is_phone,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])",
        r":[0-9A-Fa-f]{0,4}:",
        0.6,
        _HOST_WORDS,
        _is_ipv6,
    ),
)
"""All built-in recognizers. Those with a base score below the threshold require a nearby context word."""


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Find the spans of personal data in every text, without a shuffle.

    A span is reported if its score is at least ``threshold``. A span that needs the context bonus to qualify is
    dropped if it lies within a span from an earlier recognizer, like the local part of an international phone number.

    Returns:
        One row per input row, including duplicates, with its ``doc_id`` and ``spans``: ``kind``, ``start``, ``end``
        (code points, end exclusive) and ``score``, ordered by recognizer and then by start. A null or empty text has
        no spans.
    """
    return map_texts(
        documents,
        lambda texts: {"spans": _find_spans(recognizers, threshold, texts)},
        _SPANS_SCHEMA,
    )


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Like :func:`find_personal_data`, adding the ``text`` with each span replaced by a tag such as ``<EMAIL>``."""

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        spans = _find_spans(recognizers, threshold, texts)
        return {
            "spans": spans,
            "text": list(
                map(_redact_text, texts.cast(pa.large_string()).to_pylist(), spans)
            ),
        }

    return map_texts(documents, redact_batch, f"{_SPANS_SCHEMA}, text string")


def _find_spans(
    recognizers: Sequence[Recognizer], threshold: float, texts: pa.Array
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    texts = texts.cast(pa.large_string())
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(f"(?:{r.hint})" for r in recognizers))
    )
    candidate_texts = texts.take(candidate_rows)
    for recognizer in recognizers:
        for row in candidate_rows[
            np.flatnonzero(pc.match_substring_regex(candidate_texts, recognizer.hint))
        ]:
            spans = [
                span
                for span in _score_spans(recognizer, texts[row].as_py())
                if span[3] >= threshold
            ]
            spans_by_row[row] += (
                spans
                if recognizer.score >= threshold
                else _drop_contained_spans(spans_by_row[row], spans)
            )
    return spans_by_row


def _score_spans(recognizer: Recognizer, text: str) -> Iterator[Span]:
    for match in re.finditer(
        "|".join(filter(None, [f"({recognizer.pattern})", recognizer.skip])), text
    ):
        if match[1] and recognizer.confirm(match[1]):
            start, end = match.span()
            context_text = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]}"
            words = set(re.findall(r"[^\W\d_]+", context_text.lower()))
            has_positive_word = bool(words & set(recognizer.context.split()))
            has_negative_word = bool(words & _NEGATIVE_CONTEXT_WORDS)
            score = (
                recognizer.score
                + _CONTEXT_BONUS * has_positive_word
                - _CONTEXT_PENALTY * has_negative_word
            )
            yield recognizer.kind, start, end, round(min(score, 1.0), 4)


def _drop_contained_spans(accepted: list[Span], candidates: list[Span]) -> list[Span]:
    """Return the candidate spans that are not contained in any accepted span."""
    starts, ends = zip((-1, -1), *sorted(span[1:3] for span in accepted))
    running_max_end = np.maximum.accumulate(ends)
    return [
        span
        for span in candidates
        if span[2] > running_max_end[bisect_right(starts, span[1]) - 1]
    ]


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, prev_end = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if end > prev_end:
            parts += [text[prev_end:start], f"<{kind.upper()}>"]
            prev_end = end
    return "".join([*parts, text[prev_end:]])
