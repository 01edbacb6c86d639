"""Column functions that detect and redact credentials using known patterns and entropy.

Each row is processed independently, so results are unaffected by duplicate rows or by the names or
NULL values of other columns. Texts are scanned in full, and NULL text contains no secrets.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from moodwire.llm.batches import as_column, map_values, sanitize_text


class SecretPattern(NamedTuple):
    """A known secret format. The secret is the last capture group, or the full match if none."""

    kind: str
    expression: str
    min_length: int


class CharacterClass(NamedTuple):
    """An alphabet and its entropy threshold: `min_bits` per character over `window` characters."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)

# Each threshold is met by 95% of random windows drawn from its alphabet.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 32, 3.3),
    CharacterClass("entropy_alphanumeric", "A-Za-z0-9", 20, 3.7),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 32, 4.3),
)

# Known false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    # Numbers and uppercase words.
    r"^[^A-Za-z]*$",
    r"^[^0-9a-z]*$",
    # Words, and paths or identifiers made of words, with an optional trailing year.
    r"^(?:[A-Z]{0,4}[a-z]{3,}+|(?<![a-z])[A-Z]?[a-z]{1,2}+|[+/_-])++[0-9]{0,4}$",
    # UUIDs, subresource integrity hashes and placeholders.
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|0123456789|abcdefghij",
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class SecretScanner:
    """Detect secrets using regex patterns, entropy thresholds and an allow-list.

    Pattern matches are leftmost and do not overlap within a kind; they are always reported. A
    candidate for the entropy scan is a maximal run of characters from the union of all classes.
    Candidates that contain an allow-list match are skipped, as are entropy spans already covered
    by earlier detections.

    By default, a pattern's span covers only the secret, which is the part that gets redacted. With
    `whole_matches` it covers the full match, such as the key name before an assigned value.
    """

    def __init__(
        self,
        patterns: Sequence[SecretPattern] = PATTERNS,
        classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allow_list: Sequence[str] = ALLOW_LIST,
        whole_matches: bool = False,
    ) -> None:
        self._whole_matches = whole_matches
        self._patterns = [
            (rule, re.compile(rule.expression, re.ASCII)) for rule in patterns
        ]
        self._classes = [(rule, re.compile(f"[{rule.alphabet}]+")) for rule in classes]
        self._allowed = [re.compile(expression) for expression in allow_list]
        alphabet = "".join(
            f"\\x{code:02x}"
            for code in range(128)
            if any(regex.match(chr(code)) for _, regex in self._classes)
        )
        self._candidates = re.compile(
            f"[{alphabet}]{{{min(rule.window for rule in classes)},}}"
        )
        self._any_hint = "|".join(
            [self._candidates.pattern, *(p.expression for p in patterns)]
        )

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return `(kind, start, end)` spans in code points, sorted by start and then rule order."""
        detections = [
            (rule.kind, *match.span(0 if self._whole_matches else regex.groups))
            for rule, regex in self._patterns
            for match in regex.finditer(text)
            if len(match[regex.groups]) >= rule.min_length
        ]
        covered = bytearray(len(text))
        for _, start, end in detections:
            covered[start:end] = b"\1" * (end - start)
        for kind, start, end in self._entropy_spans(text):
            if covered.find(0, start, end) >= 0:
                covered[start:end] = b"\1" * (end - start)
                detections.append((kind, start, end))
        return sorted(detections, key=lambda span: span[1])

    def scan(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[str, int, int]]]]:
        """Yield `(row, text, spans)` for texts with secrets. A regex prefilter skips most texts."""
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._any_hint)
        ).to_pylist():
            if spans := self.spans(text := texts[row].as_py()):
                yield row, text, spans

    def _entropy_spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield whole character-class runs with a high-entropy window, to avoid partial leaks."""
        for candidate in self._candidates.finditer(text):
            if any(allow_regex.search(candidate[0]) for allow_regex in self._allowed):
                continue
            for rule, regex in self._classes:
                for run in regex.finditer(text, *candidate.span()):
                    if any(
                        entropy >= rule.min_bits
                        for entropy in window_entropies(run[0], rule.window)
                    ):
                        yield rule.kind, *run.span()


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    The entropy is `log2(window_size) - sum(c * log2(c)) / window_size` over the character counts
    `c`. Only two counts change per step, so the sum is updated incrementally.
    """
    entropy_terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for end, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if end >= window_size:
            yield math.log2(window_size) - total / window_size
            outgoing = text[end - window_size]
            total -= (
                entropy_terms[counts[outgoing]] - entropy_terms[counts[outgoing] - 1]
            )
            counts[outgoing] -= 1


def find_secrets(text: Column | str, scanner: SecretScanner | None = None) -> Column:
    """Return detected secrets as an array of `(kind, start, end)`, zero-based and end-exclusive."""
    scanner = scanner or SecretScanner()

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = {row: spans for row, _, spans in scanner.scan(texts)}
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return map_values(
        sanitize_text(text),
        scan_batch,
        "array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(
    text: Column | str,
    scanner: SecretScanner | None = None,
    replacement: str = "[REDACTED]",
) -> Column:
    """Replace each contiguous run of secrets with a single `replacement`. NULL is preserved."""
    scanner = scanner or SecretScanner()

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _redact_spans(text, spans, replacement)
            for row, text, spans in scanner.scan(texts)
        }
        return pc.coalesce(
            pa.array(map(redacted_by_row.get, range(len(texts))), texts.type), texts
        )

    return map_values(
        make_valid_utf8(as_column(text).cast("string")), redact_batch, "string"
    )


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], replacement: str
) -> str:
    segments, position = [], 0
    for _, start, end in spans:
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return replacement.join([*segments, text[position:]])
