"""Tests for secret detection and redaction. All credentials and numbers are fake."""

import hashlib
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm.queries import secret_spans
from colophon.llm.secret_scan import (
    BASE_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    base_secrets,
    documents,
    make_documents_with_ids,
    with_clashing_columns,
)
from tests.support import rows_of

FRAGMENTS = [
    *"token PassWord passwd secret API_KEY apikey ſecret AKIA akia EXAMPLE0".split(),
    *"0123456789ab f F é📖 x.y".split(),
    *"=: \"'\n",
]
HEX = "0123456789abcdef" * 2


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(length))
    )


def make_token_with_crc(prefix):
    body = "MadeUpForTheTest" + "x" * 14
    return (
        prefix
        + body
        + encode_base_n(
            zlib.crc32(body.encode()),
            string.digits + string.ascii_uppercase + string.ascii_lowercase,
            6,
        )
    )


def make_wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(74)
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    base58_alphabet = [
        c
        for c in string.digits + string.ascii_uppercase + string.ascii_lowercase
        if c not in "0OIl"
    ]
    return encode_base_n(int.from_bytes(data), base58_alphabet, 111)


def scan_text(text, *rules):
    return [tuple(span.values()) for span in SecretScanner(*rules).scan(text.encode())]


@given(parts=st.lists(st.sampled_from(FRAGMENTS), max_size=40))
@settings(max_examples=600, deadline=None)
def test_prefilter_does_not_change_matches(parts):
    assert scan_text("".join(parts), BASE_RULES) == base_secrets("".join(parts))


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_token_with_crc("ghp_")),
        ("npm", make_token_with_crc("npm_")),
        ("wallet", make_wallet_key()),
        ("card", "4000 0000 0000 0002"),
    ],
)
def test_detection_requires_valid_checksum(kind, secret):
    assert scan_text(f"é card no. {secret}.") == [(kind, 11, 11 + len(secret))]
    assert scan_text(f"é card no. {secret[:-1]}7.") == []


def test_matches_entire_private_key_block():
    key = "-----BEGIN MADE UP PRIVATE KEY-----\nnot-a-key\n-----END MADE UP PRIVATE KEY-----"
    assert scan_text(f"{key} {key[:40]}") == [("private_key", 0, len(key))]


def test_handles_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "é " * 500_000 + f"token = '{HEX}'",
        "0" * 300_000,
        "token=" * 50_000,
        "AKIA" * 5,
    ]
    docs_df = with_clashing_columns(
        make_documents_with_ids(spark, [*enumerate(texts), (None, HEX), (None, HEX)])
    )
    result = find_secrets(docs_df)
    rows = rows_of(result, "text", "secrets")
    assert len(rows) == len(texts) + 2
    assert all(
        [tuple(span) for span in spans] == base_secrets(text) for text, spans in rows
    )
    assert_columns_preserved(result, "secrets")
    assert find_secrets(documents(spark, [])).collect() == []


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("é📖 PassWord = 'abcdef'", (1, 0, 0), "assign:3:21", ""),
        (f'token="{HEX}"', (1, 0, 1), "assign:0:39,hex:7:39", ""),
        ("api_key: " + "AKIA" * 5, (1, 1, 0), "assign:0:29,access:9:29", ""),
        (
            "secret=abcdef card 4000 0000 0000 0002",
            (1, 0, 0),
            "assign:0:13",
            ",card:19:38",
        ),
        # The minimum length applies to the value alone. A rejected match still consumes its text.
        ("password = abcde", (0, 0, 0), "", ""),
        ("secret=token: abcdef", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    documents(spark, [case[0] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows_of(secret_spans(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for doc_id, (_, counts, base_spans, extra_spans) in enumerate(cases)
    ]


def test_redaction_replaces_only_secrets(spark):
    texts = [f"é token='{HEX}' or {HEX}", HEX, "token: short", None, ""]
    assert rows_of(redact_secrets(documents(spark, texts))) == list(
        enumerate(["é token='[SECRET]' or [SECRET]", "[SECRET]", *texts[2:]])
    )
