"""Format-based PII detection, broader candidate generation, and feature extraction for the candidate classifier.

Patterns use Java regex syntax. They are possessive and only start where a match can begin, so a long run of digits
or letters is scanned in linear time without growing the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    translate,
    when,
)

from venuecast.functions.constants import string_array
from venuecast.llm.spans import as_spans, let, find_matches

FORMAT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*FORMAT_KINDS, "ssn", "iban")

_CONTEXT_CHARS = 32

_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

_MAILBOX = r"(?i)(?<![\w.%+-])[\w.%+-]++"
_HOST = "[a-z0-9-]++"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[(\[]dot[)\]] ?| dot )"
# Each pattern scans the text independently, so candidates can overlap. Patterns are keyed by a prefilter regex found
# in all of their matches, which lets most texts skip those scans.
_CANDIDATE_PATTERNS = {
    r"[@(\[]": [
        (
            "email",
            rf"{_MAILBOX} ?(?:@|[(\[]at[)\]]) ?{_HOST}(?:(?:\.|{_OBFUSCATED_DOT_PATTERN}){_HOST})++",
        )
    ],
    "(?i)dot": [
        ("email", f"{_MAILBOX} at {_HOST}(?:{_OBFUSCATED_DOT_PATTERN}{_HOST})++")
    ],
    ":": [("ip", r"(?i)(?<![\w:])(?:[0-9a-f]{1,4}::?){2,7}[0-9a-f]{1,4}(?![\w:])")],
    "[0-9]": [
        ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
        ("card", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"),
        ("card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])"),
        ("phone", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
        (
            "phone",
            r"(?<![0-9])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        ),
        ("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
        (
            "iban",
            r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        ),
    ],
}

# Context keywords that indicate each PII kind, and keywords that indicate a number or address is not PII.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "client", "login from", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "portable"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "isbn",
    "serial",
    "version",
    "build",
    "section",
    "ref",
    "total",
    "part",
)


def format_spans(text: Column) -> Column:
    """Return the spans identified as PII by format alone, sorted by kind and start.

    Matches email addresses, IPv4 addresses, card numbers (13 to 19 digits that pass the Luhn check) and phone
    numbers (a plus sign followed by 9 to 15 digits).
    """
    detectors = {
        "email": (_EMAIL_PATTERN, "@", lambda value: lit(True)),
        "ip": (_IP_PATTERN, "[0-9]", _is_valid_ipv4),
        "card": (
            _CARD_PATTERN,
            "[0-9]",
            lambda value: length(_extract_digits(value)).between(13, 19)
            & _passes_luhn(value),
        ),
        "phone": (
            _PHONE_PATTERN,
            r"\+",
            lambda value: length(_extract_digits(value)).between(9, 15),
        ),
    }

    def find_spans(kind: str) -> Column:
        pattern, prefilter, is_valid = detectors[kind]
        return as_spans(
            F.filter(
                find_matches(_prefilter_text(text, prefilter), pattern),
                lambda match: is_valid(match.value),
            ),
            kind,
        )

    return concat(*map(find_spans, FORMAT_KINDS))


def find_candidates(text: Column) -> Column:
    """Return the PII candidates in `text`, each with `kind`, `start`, `end`, `value` and `before`/`after` context."""

    def match_pattern(filtered_text: Column, kind: str, pattern: str) -> Column:
        matches = find_matches(filtered_text, pattern, _CONTEXT_CHARS)
        return transform(matches, lambda match: match.withField("kind", lit(kind)))

    def match_with_prefilter(prefilter: str) -> Column:
        patterns = _CANDIDATE_PATTERNS[prefilter]
        return let(
            _prefilter_text(text, prefilter),
            lambda filtered_text: concat(
                *(match_pattern(filtered_text, *entry) for entry in patterns)
            ),
        )

    return concat(*map(match_with_prefilter, _CANDIDATE_PATTERNS))


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate.value
    before = candidate.before
    after = candidate.after

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?i)\b(?:{'|'.join(keywords)})\b")

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    feature_cols = {
        "kind": array_position(string_array(KINDS), candidate.kind),
        "length": length(value),
        "digits": count_matches("[0-9]"),
        "letters": count_matches("[A-Za-z]"),
        "groups": count_matches("[0-9A-Za-z]+"),
        "dots": count_matches(r"\."),
        "hyphens": count_matches("-"),
        "spaces": count_matches(" "),
        "colons": count_matches(":"),
        "brackets": count_matches(r"[(\[]"),
        "first group": length(regexp_extract(value, "[0-9]+", 0)),
        "last group": length(regexp_extract(value, "[0-9]*$", 0)),
        "first character": F.ascii(value),
        "luhn": _passes_luhn(value),
        "dotted quad": _is_valid_ipv4(translate(value, "[]", "")),
        "date": value.rlike(
            r"^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"
        ),
        "file name": value.rlike(r"(?i)\.(?:png|jpe?g|gif|svg|js|css|[0-9]+)$"),
        "own cue": coalesce(
            *(
                when(candidate.kind == kind, is_preceded_by(keywords))
                for kind, keywords in PII_KEYWORDS.items()
            )
        ),
        "harmless cue": is_preceded_by(NON_PII_KEYWORDS),
        "attached before": before.rlike(r"(?:[\w#$€£/]|\w[.-])\z"),
        "attached after": after.rlike(r"^(?:[\w/]|[.-]\w)"),
        "digits beside": before.rlike(r"[0-9]\)? \z") | after.rlike("^ [0-9]"),
        "unit after": after.rlike(
            r"(?i)^ ?(?:€|(?:usd|eur|km|kg|bytes|ms|views|people)\b)"
        ),
    }
    return array(*(feature.cast("double") for feature in feature_cols.values()))


def _prefilter_text(text: Column, prefilter: str) -> Column:
    return when(text.rlike(prefilter), text).otherwise("")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def _passes_luhn(value: Column) -> Column:
    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    checksum = aggregate(
        terms, lit(0), lambda acc, term: acc + when(term > 9, term - 9).otherwise(term)
    )
    return checksum % 10 == 0
