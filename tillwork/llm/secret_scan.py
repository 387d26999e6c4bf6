"""Detect credentials in text using three stages of increasing cost.

A single Aho-Corasick pass finds the keywords of all detectors. A detector's regex runs only on a
keyword hit, anchored at that offset. Matches whose format embeds a checksum are then validated
against it. Scanning does not require a shuffle.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm import checksums
from tillwork.llm.chunks import decoded, apply_text_udf

# Sentinel keyword that matches the start of a run of 24 or more lowercase hexadecimal digits.
HEX_RUN = "\0" * 24

_HEX_TRANSLATION_TABLE = bytes(byte not in b"0123456789abcdef" for byte in range(256))


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with a keyword (case-insensitive). The secret is the last
    capture group, or the whole match if there are no groups. A detector's matches are leftmost and
    non-overlapping, including those that ``is_valid`` later rejects.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[str], bool] = bool


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9]){pattern}(?![A-Za-z0-9])"


# Three generic patterns, followed by the published formats of common tokens and keys.
DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    Detector("access", ("akia",), "AKIA[A-Z0-9]+", lambda key: len(key) >= 20),
    Detector("hex", (HEX_RUN,), "[0-9a-f]+"),
    Detector(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        _with_word_boundaries("gh[pousr]_[A-Za-z0-9]{36}"),
        checksums.has_crc32_suffix,
    ),
    Detector(
        "npm_token",
        ("npm_",),
        _with_word_boundaries("npm_[A-Za-z0-9]{36}"),
        checksums.has_crc32_suffix,
    ),
    Detector(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        _with_word_boundaries(f"[xyz]prv[{checksums.BASE58}]{{107}}"),
        checksums.is_base58check,
    ),
    Detector(
        "age_key",
        ("age-secret-key-1",),
        _with_word_boundaries(f"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}"),
        checksums.is_bech32,
    ),
    Detector(
        "web_token",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]+\.[\w-]{16,}",
        checksums.has_signing_header,
    ),
    Detector(
        "slack_token",
        ("xoxb-", "xoxp-"),
        _with_word_boundaries(r"xox[bp]-(?:\d+-){2,3}[A-Za-z0-9]{24,}"),
    ),
    Detector(
        "stripe_key",
        ("sk_live_", "rk_live_"),
        _with_word_boundaries("[sr]k_live_[A-Za-z0-9]{24,}"),
    ),
    Detector("google_key", ("aiza",), _with_word_boundaries(r"AIza[\w-]{35}")),
    Detector(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]{48,}"
        r"-----END [A-Z ]{0,16}PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    whole_match: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (``kind``, ``start``, ``end``) for each row.

    Offsets are zero-based code points, with ``end`` exclusive. Secrets are sorted by start offset,
    then by detector order; secrets of different kinds may overlap. Null or empty text yields no
    secrets, and duplicate rows are scanned independently.

    By default a span covers only the secret. With ``whole_match`` it covers the full regex match,
    so the span of an assignment starts at its keyword.
    """
    scanner = _Scanner(detectors, whole_match)
    secrets = apply_text_udf(
        lambda texts: [scanner.spans(decoded(text)) for text in texts],
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace secrets in each row with ``mask``, merging overlaps. Null text stays null."""
    scanner = _Scanner(detectors)

    def redact_text(text: str) -> str:
        segments, cursor = [], 0
        for _, start, end in scanner.spans(text):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    redacted_text = apply_text_udf(
        lambda texts: [redact_text(decoded(text)) for text in texts], "string"
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted_text))


class _Scanner:
    def __init__(self, detectors: Sequence[Detector], whole_match: bool = False):
        self.detectors = detectors
        self.whole_match = whole_match
        self.patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        indexes_by_keyword: dict[str, list[int]] = {}
        for index, detector in enumerate(detectors):
            for keyword in detector.keywords:
                indexes_by_keyword.setdefault(keyword.lower(), []).append(index)
        self.woken_by_hex = indexes_by_keyword.pop(HEX_RUN, [])
        self.automaton = ahocorasick.Automaton()
        for keyword, indexes in indexes_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), indexes))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans = []
        last_match_ends = [0] * len(self.detectors)
        for start, index in sorted(self._hits(text)):
            if start >= last_match_ends[index] and (
                match := self.patterns[index].match(text, start)
            ):
                last_match_ends[index] = match.end()
                if self.detectors[index].is_valid(match[match.re.groups]):
                    span_start, end = match.span(
                        0 if self.whole_match else match.re.groups
                    )
                    spans.append((span_start, index, end))
        return [
            (self.detectors[index].kind, start, end)
            for start, index, end in sorted(spans)
        ]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, detector index) for each detector triggered by a keyword hit."""
        # One byte per code point preserves offsets and limits lowercasing to ASCII letters.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self.automaton):
            for last_offset, (length, indexes) in self.automaton.iter(
                ascii_bytes.lower().decode()
            ):
                yield from ((last_offset + 1 - length, index) for index in indexes)

        non_hex_mask = ascii_bytes.translate(_HEX_TRANSLATION_TABLE) + b"\1"
        hex_run = HEX_RUN.encode()
        end = 0
        while (start := non_hex_mask.find(hex_run, end)) >= 0:
            yield from ((start, index) for index in self.woken_by_hex)
            end = non_hex_mask.find(b"\1", start)
