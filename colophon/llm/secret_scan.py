"""Detect and redact credentials in text.

An Aho-Corasick automaton finds the keyword prefixes of each secret type. The rule's regex is only
evaluated at those offsets, and formats with a built-in checksum must also pass validation.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.columns import BlockFunction, map_blocks, to_valid_unicode

PLACEHOLDER = "[SECRET]"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Checksum alphabets, ordered by digit value.
_BASE62 = (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
_BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Byte translation tables (``Rule.view``) applied to the text before the keyword search.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_DIGIT_TABLE = bytes(
    ord("h") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256)
)


def _decode_base_n(digits: bytes, alphabet: bytes) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def has_crc32(token: bytes) -> bool:
    """Return whether the last six characters are the base62 CRC-32 of the preceding 30."""
    return _decode_base_n(token[-6:], _BASE62) == zlib.crc32(token[-36:-6])


def has_base58_check(key: bytes) -> bool:
    """Return whether the last four decoded bytes match the payload's double SHA-256 prefix."""
    value = _decode_base_n(key, _BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_luhn_digit(number: bytes) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(re.findall(rb"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@dataclass(frozen=True)
class Rule:
    """A detection rule for one secret type.

    Every match of ``pattern`` must start with a keyword after translation through ``view``.
    The secret is the named group ``secret`` if present, otherwise the whole match. Length and
    checksum checks apply to the secret. The span also covers only the secret, unless
    ``whole_match`` is set.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: bytes
    min_length: int = 1
    checksum: Callable[[bytes], bool] | None = None
    view: bytes = LOWERCASE_TABLE
    whole_match: bool = False


# Secrets detected by pattern alone: assigned values, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        rb"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    Rule("access", ("akia",), rb"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("h" * 24,), rb"[0-9a-f]+", min_length=24, view=HEX_DIGIT_TABLE),
)

# Published token and key formats.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
        checksum=has_crc32,
    ),
    Rule("npm", ("npm_",), rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])", checksum=has_crc32),
    Rule(
        "wallet",
        ("xprv",),
        rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])",
        checksum=has_base58_check,
    ),
    Rule(
        "card",
        ("card",),
        rb"(?i:card)[^0-9\n]{0,16}(?P<secret>[2-6](?:[ -]?[0-9]){12,18})(?![0-9])",
        checksum=has_luhn_digit,
    ),
    Rule(
        "private_key",
        ("-----begin ",),
        rb"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]|-(?!----))++"
        rb"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Scans text for secrets, with one automaton per translation table."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern) for rule in rules]
        self._automata: dict[bytes, ahocorasick.Automaton] = {}
        for index, rule in enumerate(rules):
            automaton = self._automata.setdefault(rule.view, ahocorasick.Automaton())
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (index, len(keyword))]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, data: bytes) -> list[dict]:
        """Return the secret spans in UTF-8 text, sorted by start offset and then rule order."""
        spans, char_offset, byte_offset = [], 0, 0
        for start, index, end in sorted(self._matches(data)):
            char_offset += len(data[byte_offset:start].decode())
            byte_offset = start
            length = len(data[start:end].decode())
            kind = self._rules[index].kind
            spans.append(
                {"kind": kind, "start": char_offset, "end": char_offset + length}
            )
        return spans

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        hits = [
            (last + 1 - length, index)
            for view, automaton in self._automata.items()
            for last, keywords in automaton.iter(data.translate(view).decode("latin-1"))
            for index, length in keywords
        ]
        # A match consumes its span for that rule, even if it fails the length or checksum check.
        min_start = [0] * len(self._rules)
        for start, index in sorted(hits):
            if start >= min_start[index] and (
                match := self._patterns[index].match(data, start)
            ):
                min_start[index] = match.end()
                rule = self._rules[index]
                group = match.re.groupindex.get("secret", 0)
                secret = match[group]
                if len(secret) >= rule.min_length and (
                    not rule.checksum or rule.checksum(secret)
                ):
                    span_start, span_end = match.span(0 if rule.whole_match else group)
                    yield span_start, index, span_end


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are in code points, end exclusive. Matches of one kind are leftmost and do not overlap;
    matches of different kinds may. Null text is treated as empty. Each row is scanned in full and
    independently, so duplicate rows get identical spans and empty input returns no rows.
    """

    def make_scanner() -> BlockFunction:
        scan = SecretScanner(rules).scan
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )
        return lambda texts: pa.array(map(scan, texts.to_pylist()), pa.list_(span_type))

    return documents.withColumn(
        "secrets",
        map_blocks(
            to_valid_unicode(text_column).cast("binary"), _SPANS_TYPE, make_scanner
        ),
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    placeholder: str = PLACEHOLDER,
    text_column: str = "text",
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects with the placeholder.

    Overlapping or adjacent secrets are merged. Null text and text without secrets are unchanged.
    """

    def make_redactor() -> BlockFunction:
        scan = SecretScanner(rules).scan

        def redact(data: bytes) -> str | None:
            text, parts, prev_end = None, [], -1
            for span in scan(data):
                text = text or data.decode()
                if span["start"] > prev_end:
                    parts += [text[max(prev_end, 0) : span["start"]], placeholder]
                prev_end = max(prev_end, span["end"])
            return text and "".join([*parts, text[prev_end:]])

        return lambda texts: pa.array(map(redact, texts.to_pylist()), pa.string())

    redacted = map_blocks(
        to_valid_unicode(text_column).cast("binary"), "string", make_redactor
    )
    return documents.withColumn(text_column, F.coalesce(redacted, text_column))
