"""Text metrics and the quality rules based on them.

The rules follow Rae et al., "Scaling Language Models" (2021), and Raffel et al.'s word list filter (2020). Stop word
checks are omitted because they are language-specific. The insult blocklist is English; for other languages, add a
rule with `make_word_list_rule` or learn one with `word_lists`.
"""

import string
from collections import Counter
from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

import numpy as np

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()
_UPPERCASE = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()

# Common English terms of abuse.
ENGLISH_INSULTS = """
    asshole bastard bitch clown cretin degenerate dimwit disgusting dumbass halfwit idiot idiotic idiots imbecile
    jackass loser losers lowlife moron moronic morons nitwit pathetic scum scumbag stupid trash vermin worthless
""".split()


class TextMetrics(dict):
    """Metrics for a single `text`, keyed by name, computed lazily and cached.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` counts non-blank lines
    that duplicate an earlier line, and `n_repeat_words` counts words covered by a repeated word trigram.
    """

    def __missing__(self, name: str) -> Any:
        self[name] = _METRIC_FUNCTIONS[name](self)
        return self[name]

    def count(self, characters: bytes) -> int:
        """Count the occurrences of the given ASCII characters in the text."""
        return len(self["utf8"]) - len(self["utf8"].translate(None, characters))

    def listed_share(self, blocklist: frozenset[bytes]) -> float:
        """Return the fraction of words in `blocklist`, ignoring case and punctuation. A single match counts as zero."""
        n_matches = sum(map(blocklist.__contains__, self["bare_words"]))
        return n_matches / self["n_words"] if n_matches > 1 else 0.0


class Rule(NamedTuple):
    """A named rejection predicate over text metrics."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def make_word_list_rule(
    name: str, words: Iterable[str], max_fraction: float = 0.001
) -> Rule:
    """Build a rule that rejects a text if the lowercase `words` match more than once and exceed `max_fraction`."""
    blocklist = frozenset(word.encode() for word in words)
    return Rule(name, lambda metrics: metrics.listed_share(blocklist) > max_fraction)


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


_METRIC_FUNCTIONS: dict[str, Callable[[TextMetrics], Any]] = {
    "utf8": lambda metrics: metrics["text"].encode(),
    "words": lambda metrics: metrics["utf8"].split(),
    "bare_words": lambda metrics: metrics["utf8"]
    .lower()
    .translate(None, _PUNCTUATION)
    .split(),
    "lines": lambda metrics: [
        line for line in metrics["utf8"].split(b"\n") if line.strip()
    ],
    "n_words": lambda metrics: len(metrics["words"]),
    "word_chars": lambda metrics: len(metrics["text"]) - metrics.count(_WHITE_SPACE),
    "n_symbols": lambda metrics: metrics.count(_SYMBOLS),
    "n_capitals": lambda metrics: metrics.count(_UPPERCASE),
    "n_non_letters": lambda metrics: metrics.count(_DIGITS + _PUNCTUATION),
    "n_dup_lines": lambda metrics: len(metrics["lines"]) - len(set(metrics["lines"])),
    "n_repeat_words": lambda metrics: _count_repeated_words(metrics["words"]),
    "n_commonest_word": lambda metrics: max(
        Counter(metrics["words"]).values(), default=0
    ),
}

RULES = (
    Rule("too_short", lambda metrics: metrics["n_words"] < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda metrics: 100 * metrics["n_repeat_words"]
        > MAX_REPEATED_PERCENT * metrics["n_words"],
    ),
    Rule(
        "repeated_lines",
        lambda metrics: metrics["n_dup_lines"] > max(0.3 * len(metrics["lines"]), 2),
    ),
    Rule(
        "repeated_word",
        lambda metrics: metrics["n_commonest_word"] > 0.25 * metrics["n_words"],
    ),
    Rule(
        "odd_word_length",
        lambda metrics: not 3 * metrics["n_words"]
        <= metrics["word_chars"]
        <= 12 * metrics["n_words"],
    ),
    Rule(
        "symbols",
        lambda metrics: metrics["n_symbols"] > 0
        and metrics["n_symbols"] > 0.1 * metrics["n_words"],
    ),
    Rule(
        "few_letters",
        lambda metrics: metrics["n_non_letters"] > 0.4 * metrics["word_chars"],
    ),
    Rule(
        "shouting", lambda metrics: metrics["n_capitals"] > 0.4 * metrics["word_chars"]
    ),
    make_word_list_rule("abusive", ENGLISH_INSULTS),
)
