"""Detects credentials using known patterns and Shannon entropy.

The scan is a single native Spark expression, so it needs no Python UDF or shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.llm.corpus import text_or_empty
from grovecast.llm.expressions import let, find_match_spans


@dataclass(frozen=True)
class SecretPattern:
    """A regex that flags a secret when capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its sliding-window entropy threshold, in bits per character."""

    kind: str
    alphabet: str
    min_entropy: float
    window: int = 20

    @property
    def pattern(self) -> str:
        """The regex for a candidate: at least ``window`` consecutive characters of the alphabet."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}+"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Ordered by alphabet size. Each threshold is about two standard deviations below the mean entropy
# of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.7
    ),
)

# An uppercase, lowercase or camel case word with an optional numeric suffix.
_WORD_PATTERN = "(?:[A-Z]++(?![a-z])|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]*+"

# False positives: words, numbers, names and paths; UUIDs; placeholders; sequential characters.
ALLOW_LIST = (
    f"^{_WORD_PATTERN}(?:[-_/+]{_WORD_PATTERN})*+$",
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "(?i)example|sample|dummy|placeholder|changeme|x{6}",
    "(?i)abcdefgh|12345678",
)


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, stop_threshold: float = math.inf
) -> Column:
    """Return a candidate's maximum sliding-window Shannon entropy, in bits per character.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. When
    the window slides, one character enters and one leaves, so only two terms of the sum change.
    Counting stops once a window reaches ``stop_threshold``, which keeps long random strings cheap.
    """
    window_size = char_class.window
    terms = F.lit(
        [0.0, *(count * math.log2(count) for count in range(1, window_size + 1))]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def to_entropy(total: Column) -> Column:
        return math.log2(window_size) - total / window_size

    def scan_windows(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            entering = codes[index]
            leaving = F.get(codes, index - window_size)

            def term_delta(code: Column, step: int) -> Column:
                count = F.get(acc["counts"], code)
                return F.zeroifnull(F.get(terms, count + step) - F.get(terms, count))

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == entering).cast("int")
                    - code.eqNullSafe(leaving).cast("int")
                )

            total = acc["total"] + term_delta(entering, 1) + term_delta(leaving, -1)
            min_total = F.least(acc["lowest"], F.when(index >= window_size - 1, total))
            next_state = make_state(
                F.transform(acc["counts"], update_count), total, min_total
            )
            threshold_reached = to_entropy(acc["lowest"]) >= stop_threshold
            return F.when(threshold_reached | (entering == leaving), acc).otherwise(
                next_state
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        indices = F.sequence(F.lit(0), F.size(codes) - 1)
        final_state = F.aggregate(
            indices, make_state(zero_counts, F.lit(0.0), F.lit(math.inf)), slide_window
        )
        return to_entropy(final_state["lowest"])

    alphabet = F.lit(char_class.alphabet)
    char_codes = F.transform(
        F.split(candidate, ""), lambda char: F.instr(alphabet, char) - 1
    )
    return let(char_codes, scan_windows)


def _find_pattern_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = F.regexp_extract(
            match["value"], secret_pattern.pattern, secret_pattern.group
        )
        return F.length(secret) >= secret_pattern.min_length

    return F.filter(find_match_spans(text, secret_pattern.pattern), meets_min_length)


def _find_high_entropy_matches(
    text: Column, char_class: CharacterClass, ignore_patterns: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        is_ignored = match["value"].rlike(
            "|".join(f"(?:{p})" for p in ignore_patterns) or "^$"
        )
        threshold = char_class.min_entropy
        return ~is_ignored & (
            max_window_entropy(match["value"], char_class, threshold) >= threshold
        )

    return F.filter(find_match_spans(text, char_class.pattern), is_secret)


def _as_spans(matches: Column, rank: int, kind: str) -> Column:
    labels = F.lit(rank).alias("rank"), F.lit(kind).alias("kind")
    return F.transform(
        matches,
        lambda m: F.struct(m["start"].alias("start"), *labels, m["end"].alias("end")),
    )


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return detected secrets as an array of structs: ``kind``, ``start`` and exclusive ``end``.

    Positions are zero-based code point offsets. Spans are sorted by start, then by the order of
    their kinds, and spans of different kinds may overlap. An entropy candidate is skipped if it
    fully matches an earlier character class or contains an ``allow_list`` match. Matches of
    ``patterns`` are never skipped.
    """
    matches_by_kind = {
        pattern.kind: _find_pattern_matches(text, pattern) for pattern in patterns
    }
    for index, char_class in enumerate(char_classes):
        earlier_patterns = [f"^{earlier.pattern}$" for earlier in char_classes[:index]]
        matches_by_kind[char_class.kind] = _find_high_entropy_matches(
            text, char_class, [*earlier_patterns, *allow_list]
        )
    spans = [
        _as_spans(matches, rank, kind)
        for rank, (kind, matches) in enumerate(matches_by_kind.items())
    ]
    return F.transform(
        F.sort_array(F.concat(*spans)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets, without the secret values.

    Returns one row per input row, including rows with duplicate or null ids. Null, empty or clean
    text has no spans. There is no limit on the text length or the number of spans.
    """
    return docs.select(
        "doc_id",
        find_secret_spans(text_or_empty(), allow_list=allow_list).alias("spans"),
    )
