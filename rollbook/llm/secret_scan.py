"""Detect credentials in text, in three stages of increasing cost.

1. Find the keywords of all rules in a single Aho-Corasick pass.
2. Run each rule's regex only at its keyword hits, anchored at the start of the keyword.
3. Validate the checksum for formats that have one, and drop invalid matches.

The scan runs row by row, needs no shuffle, and is linear in the text length.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.checksums import ends_in_crc32, is_base58check, is_bech32
from rollbook.llm.texts import sanitize_utf8

Span = tuple[str, int, int]

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Every match of `pattern` must start with one of `keywords` (lowercase ASCII, matched
    case-insensitively). Formats without a keyword set `alphabet` instead and are tried at each run
    of at least `min_length` such characters. A match is dropped if its capture `group` (the secret
    value) is shorter than `min_length` or fails `is_valid`. Scanning resumes after it either way.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    group: int = 0
    is_valid: Callable[[str], bool] = bool


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        min_length=8,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", ("akia",), min_length=16),
    Rule("hex", "[0-9a-f]+", alphabet="0123456789abcdef", min_length=32),
)
# Credentials that can be identified by their published prefix and format alone.
FORMAT_RULES = (
    Rule(
        "github",
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        is_valid=ends_in_crc32,
    ),
    Rule("npm", r"\bnpm_[A-Za-z0-9]{36}\b", ("npm_",), is_valid=ends_in_crc32),
    Rule(
        "age",
        r"\bAGE-SECRET-KEY-1[A-Z0-9]{58}\b",
        ("age-secret-key-1",),
        is_valid=is_bech32,
    ),
    Rule(
        "wallet",
        r"\b[txyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        ("tprv", "xprv", "yprv", "zprv"),
        is_valid=is_base58check,
    ),
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[^-]++|-(?!----))*+-----END \1-----",
        ("-----begin ",),
    ),
)
RULES = (*GENERIC_RULES, *FORMAT_RULES)


class Scanner:
    """A secret scanner with precompiled rules, built once per task."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._masks = {
            rule_idx: bytes(chr(byte) in rule.alphabet for byte in range(256))
            for rule_idx, rule in enumerate(rules)
            if rule.alphabet
        }
        self._automaton = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords}:
            rule_indices = [
                rule_idx
                for rule_idx, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self._automaton.add_word(keyword, (len(keyword), rule_indices))
        self._automaton.make_automaton()

    def spans(self, text: str, secrets_only: bool = False) -> list[Span]:
        """Return (kind, start, end) for each match, sorted by start offset and then rule order."""
        spans = []
        for rule_idx, hits in self._hits(text).items():
            group = self._rules[rule_idx].group if secrets_only else 0
            matches = self._confirmed(rule_idx, text, sorted(hits))
            spans += [
                (match.start(group), rule_idx, match.end(group)) for match in matches
            ]
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(spans)
        ]

    def redact(self, text: str, placeholder: str) -> str | None:
        """Replace secrets with `placeholder`, merging overlaps. Return None if none are found."""
        parts, cursor = [], 0
        for _, start, end in self.spans(text, secrets_only=True):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def _hits(self, text: str) -> dict[int, list[int]]:
        """Return candidate match offsets, keyed by rule index."""
        ascii_bytes = text.encode("ascii", "replace")
        hits = defaultdict(list)
        if len(self._automaton):
            for end_idx, (length, rule_indices) in self._automaton.iter(
                ascii_bytes.lower().decode()
            ):
                for rule_idx in rule_indices:
                    hits[rule_idx].append(end_idx + 1 - length)
        for rule_idx, mask in self._masks.items():
            flags = ascii_bytes.translate(mask) + b"\0"
            min_run = b"\1" * self._rules[rule_idx].min_length
            start = flags.find(min_run)
            while start >= 0:
                hits[rule_idx].append(start)
                start = flags.find(min_run, flags.index(0, start))
        return hits

    def _confirmed(
        self, rule_idx: int, text: str, hits: list[int]
    ) -> Iterator[re.Match]:
        rule, cursor = self._rules[rule_idx], 0
        for hit in hits:
            if hit >= cursor and (match := self._patterns[rule_idx].match(text, hit)):
                cursor, secret = match.end(), match[rule.group]
                if len(secret) >= rule.min_length and rule.is_valid(secret):
                    yield match


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret in `text`.

    Offsets are in code points and `end` is exclusive. Spans of the same kind are leftmost and
    non-overlapping; spans of different kinds may overlap. An assignment's span covers both keyword
    and value. Texts are scanned in full, and null or empty text yields an empty array. All rows and
    columns are kept, including duplicates and nulls, but an existing `secrets` is overwritten.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "") for text in texts], _SPANS_ARROW_TYPE
            )

    return documents.withColumn("secrets", scan(sanitize_utf8()))


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects in `text` with `placeholder`.

    All rows and columns are kept. For assignments only the value is replaced, and overlapping
    secrets share one placeholder. Texts without secrets, including nulls, are left unchanged and
    are not serialized back from the Python worker.
    """

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for texts in batches:
            redacted = [
                scanner.redact(text.as_py() or "", placeholder) for text in texts
            ]
            yield pa.array(redacted, pa.string())

    return documents.withColumn("text", F.coalesce(redact(sanitize_utf8()), "text"))
