"""Secret detection and redaction based on known formats and entropy, using only built-in column functions.

Keys are random, so they contain a window with much higher entropy than words or identifiers. Rows are processed
independently, with no shuffle and no limit on text length.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    char,
    concat,
    expr,
    least,
    length,
    lit,
    make_valid_utf8,
    overlay,
    sequence,
    struct,
    substring,
    when,
)

from venuecast.functions.constants import long_array
from venuecast.llm.documents import sanitize_text, with_text
from venuecast.llm.spans import (
    as_spans,
    flat_map,
    let,
    find_matches,
    sort_distinct_spans,
    redact,
)

FORMAT_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"
REDACTION_MARKER = "[REDACTED]"


class CharacterClass(NamedTuple):
    """A character set whose runs are flagged as secrets if any `window` reaches `min_bits` of entropy per character.

    `characters` must be a subset of the base64 alphabet, and `window` must be between 20 and 127.
    """

    characters: str
    window: int
    min_bits: float


# Hexadecimal, uppercase alphanumeric and base64. About 99% of random windows reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 24, 3.0),
    CharacterClass("0-9A-Z", 20, 3.35),
    CharacterClass("0-9A-Za-z+/_-", 24, 3.85),
)

_IDENTIFIER_PART_PATTERN = "(?:(?:[A-Z]?+[a-z]{2,}+)++|[A-Z]++|[a-z])?+[0-9]*+"
# Known false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    f"^{_IDENTIFIER_PART_PATTERN}(?:[+/_-]{_IDENTIFIER_PART_PATTERN})*+$",  # words, numbers, identifiers and paths
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    "^sha(?:1|256|384|512)-",  # integrity digests
    "(?i)example|sample|dummy|placeholder|changeme|xxxxxx",
    "(?i)abcdefgh|01234567|12345678|qwertyui",
)

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_ASSIGNED_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"
# Every access key, hex key and character class run is contained in a match of this pattern.
_CANDIDATE_PATTERN = "(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{20,}+"

# Sums of c * log2(c) are stored as fixed-point integers, so the sliding window does not accumulate rounding error.
_FIXED_POINT_SCALE = 1 << 40


def peak_entropy(text: Column, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy of an ASCII string, in bits per character.

    The result is null if the string is shorter than `window`.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Each step updates only the
    counts of the outgoing and incoming characters. Counts are stored as the code points of a string, because
    `overlay` can replace one of them without iterating over the others.
    """
    if not 1 <= window <= 127:
        raise ValueError(f"window must be from 1 to 127, not {window}")
    terms = long_array(
        round(_FIXED_POINT_SCALE * count * math.log2(max(count, 1)))
        for count in range(window + 1)
    )

    def update_count(state: Column, character: Column, delta: int) -> Column:
        def update_at(index: Column) -> Column:
            return let(
                F.ascii(substring(state.counts, index, 1)),
                lambda count: struct(
                    overlay(state.counts, char(count + delta), index, 1).alias(
                        "counts"
                    ),
                    (state.total + terms[count + delta] - terms[count]).alias("total"),
                    state.least.alias("least"),
                ),
            )

        return let(F.ascii(character.cast("string")) + 1, update_at)

    def slide_window(data: Column, state: Column, pos: Column) -> Column:
        trimmed_state = when(
            pos > window, update_count(state, substring(data, pos - window, 1), -1)
        ).otherwise(state)
        return let(
            let(
                trimmed_state,
                lambda current: update_count(current, substring(data, pos, 1), 1),
            ),
            lambda updated: updated.withField(
                "least", when(pos >= window, least(updated.least, updated.total))
            ),
        )

    def find_min_total(data: Column) -> Column:
        initial_state = expr(
            "struct(repeat(char(0), 128) AS counts, 0L AS total, CAST(NULL AS long) AS least)"
        )
        final_state = aggregate(
            sequence(lit(1), length(data)),
            initial_state,
            lambda state, pos: slide_window(data, state, pos),
        )
        return when(length(data) >= window, final_state.least)

    return math.log2(window) - let(text.cast("binary"), find_min_total) / (
        _FIXED_POINT_SCALE * window
    )


def find_secret_spans(
    text: Column | str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secret spans in `text`, sorted by start and kind. Null or empty text has no spans.

    - `assign`: a name such as password or token, a colon or equals sign, and a value of six or more characters.
    - `access`: AKIA followed by 16 or more uppercase letters or digits.
    - `hex`: 24 or more lowercase hex digits.
    - `entropy`: a run of one of the `classes` with a window that reaches its entropy threshold, unless a Java regex
      in `allow_list` matches within the run or its enclosing base64 string. Other kinds are never suppressed.
    """
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def find_entropy_spans(candidate: Column, char_class: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            return ~run.value.rlike(allow_pattern) & (
                peak_entropy(run.value, char_class.window) >= char_class.min_bits
            )

        runs = find_matches(
            candidate.value, f"[{char_class.characters}]{{{char_class.window},}}+"
        )
        return as_spans(F.filter(runs, is_secret), ENTROPY_KIND, candidate.start)

    def scan_candidate(candidate: Column) -> Column:
        format_matches = concat(
            as_spans(
                find_matches(candidate.value, _ACCESS_KEY_PATTERN),
                "access",
                candidate.start,
            ),
            as_spans(
                find_matches(candidate.value, _HEX_KEY_PATTERN), "hex", candidate.start
            ),
        )
        entropy_candidates = F.filter(
            array(candidate), lambda match: ~match.value.rlike(allow_pattern)
        )
        return concat(
            format_matches,
            *(
                flat_map(
                    entropy_candidates,
                    lambda match, char_class=char_class: find_entropy_spans(
                        match, char_class
                    ),
                )
                for char_class in classes
            ),
        )

    def scan_text(sanitized_text: Column) -> Column:
        assignments = F.filter(
            find_matches(
                sanitized_text,
                f"{_ASSIGNMENT_PREFIX_PATTERN}{_ASSIGNED_VALUE_CHAR_PATTERN}++",
            ),
            lambda match: match.value.rlike(
                f"^{_ASSIGNMENT_PREFIX_PATTERN}{_ASSIGNED_VALUE_CHAR_PATTERN}{{{_MIN_ASSIGNED_VALUE_LENGTH}}}"
            ),
        )
        return concat(
            as_spans(assignments, "assign"),
            flat_map(find_matches(sanitized_text, _CANDIDATE_PATTERN), scan_candidate),
        )

    return sort_distinct_spans(
        let(sanitize_text(text), scan_text),
        [*FORMAT_KINDS, ENTROPY_KIND],
        by=["start", "kind", "end"],
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_secret_spans` for every row, including duplicates and null ids."""
    return docs.select(
        "doc_id", find_secret_spans("text", allow_list=allow_list).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each secret in `text` with `REDACTION_MARKER`, preserving all rows, columns, other text and nulls."""
    spans = find_secret_spans("text", allow_list=allow_list)
    return with_text(
        docs, redact(make_valid_utf8("text"), spans, lambda _: lit(REDACTION_MARKER))
    )
