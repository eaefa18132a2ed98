"""Tests that the prefiltered scan matches reference regexes and checksums reject false positives.

All credentials are synthetic, or built from a counter or a published test vector.
"""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.checksums import BASE58, BASE62, is_base58check, is_bech32
from rollbook.llm.queries import secret_findings
from rollbook.llm.secret_scan import (
    GENERIC_RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import create_text_df, with_conflicting_columns

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *"password PassWd secret ſecret toKen to\u212aen api_key APIKEY api__key AKIA akia".split(),
    *" :=\"'\n😀İ-",
    *(" = ", "ABCDEF12", "abc", HEX[:16], HEX[:15]),
]
SCANNER = Scanner()
GENERIC_SCANNER = Scanner(GENERIC_RULES)


def reference_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        (
            "assign",
            re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII),
            2,
            8,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 16),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, matches, group, min_length in rules
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def make_crc_token(prefix):
    body = "MadeUpForTheTest".ljust(30, "0")
    return f"{prefix}_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}"


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), BASE58, 111)


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_generic_spans_match_unanchored_regex_search(text):
    assert GENERIC_SCANNER.spans(text) == reference_spans(text)


def test_match_below_min_length_still_consumes_input():
    assert SCANNER.spans("token=token =ABCDEFGHIJ") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_crc_token("ghp")),
        ("npm", make_crc_token("npm")),
        ("wallet", make_wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
)
def test_reports_secret_only_with_valid_checksum(kind, secret):
    assert SCANNER.spans(f"😀 {secret}.") == [(kind, 2, 2 + len(secret))]
    assert SCANNER.spans(f"😀 {secret[:20]}7{secret[21:]}.") == []


def test_checksums_match_published_test_vectors():
    assert (
        is_bech32("A12UEL5L")
        and not is_bech32("A12UEL5X")
        and not is_bech32("A1BUEL5L")
    )
    assert is_base58check("1111111111111111111114oLvT2")


def test_private_key_block_requires_matching_end_marker():
    begin = "-----BEGIN EC PRIVATE KEY-----\nmade-up\n"
    end = "-----END EC PRIVATE KEY-----"
    start = len(begin) * 20_000
    assert SCANNER.spans(begin * 20_001 + end) == [
        ("private_key", start, start + len(begin + end))
    ]


def test_reports_code_point_offsets_at_end_of_long_text(spark, tmp_path):
    offset = 2_000_000
    rows = [
        (1, None),
        (2, ""),
        *[(None, "é" * offset + f"token: {HEX} {make_crc_token('gho')}")] * 2,
    ]
    with_conflicting_columns(
        create_text_df(spark, rows), "secrets", "spans"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    generic_spans = f"assign:{offset}:{offset + 39},hex:{offset + 7}:{offset + 39}"
    all_spans = f"{generic_spans},github:{offset + 40}:{offset + 80}"
    flagged_row = (
        None,
        1,
        0,
        1,
        hashlib.sha256(generic_spans.encode()).hexdigest(),
        all_spans,
    )
    clean_rows = [
        (doc_id, 0, 0, 0, hashlib.sha256().hexdigest(), "") for doc_id in (1, 2)
    ]
    assert_rows_equal(
        secret_findings(spark, str(tmp_path)), [*clean_rows, flagged_row, flagged_row]
    )


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    rows = [
        (1, f'a token="x{HEX}y" b AKIA{"A" * 12} c'),
        (2, "no token here"),
        (3, None),
    ]
    expected = [(1, 'a token="[REDACTED]" b [REDACTED] c'), *rows[1:]]
    assert_rows_equal(redact_secrets(create_text_df(spark, rows)), expected)
    assert SCANNER.spans(expected[0][1]) == []


def test_handles_invalid_utf8_and_empty_input(spark):
    malformed_df = spark.sql(f"SELECT concat(CAST(X'ff' AS string), '{HEX}') AS text")
    assert find_secrets(malformed_df).first().secrets == [("hex", 1, 33)]
    assert find_secrets(create_text_df(spark, [])).isEmpty()
