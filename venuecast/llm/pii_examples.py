"""Synthetic training data for the PII classifier, for corpora without manual labels.

Each example is a corpus passage with one generated value inserted: either PII or a hard negative that resembles it.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, isnotnull, lit, regexp_extract_all, struct

from venuecast.llm.documents import sample_texts
from venuecast.llm.pii_candidates import PII_KEYWORDS, NON_PII_KEYWORDS

N_EXAMPLES = 12_000
N_PASSAGES = 1_000

_N_PARTITIONS = 4

# Template placeholders: # digit, ~ name, ^ uppercase letter, & hex digit, * number up to 255, ! Luhn check digit.
_PII_TEMPLATES = {
    "email": (
        "~.~@~.com",
        "~##@~.~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "~ at ~ dot org",
        "~ @ ~.de",
    ),
    "ip": (
        "*.*.*.*",
        "*[.]*[.]*[.]*",
        "2&&&:&&&&:&&&&:&&&:&&&&:&&&&:&&:&&&&",
        "2&&&:&&&::&&&&:&&&&",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37## ###### ####!",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ### ### ###",
        "0# ## ## ## ##",
        "0### #######",
        "00## ## #### ####",
        "0###/######",
        "+###########",
    ),
    "ssn": ("###-##-####", "### ## ####"),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "ES######################",
    ),
}
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "19##-20##",
    "20##-0#-2# 1#:3#:4#",
    "1#:2#:0#",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "#######",
    "########",
    "#########",
    "###-#######-#######",
    "#.########",
    "##.######",
    "#.###.###",
    "$#########",
    "### ### ### people",
    "## ## ## ## ## ## ## ##",
    "# # # # # # # #",
    "v#.#.#.##",
    "#.#.#.#.#",
    "1#.#.3##.9##",
    "~@2x.png",
    "~@#.#.#",
    "^^##^^^^##^^^#^^^#",
    "^^-####-####",
    "~/##########/~",
    "&&&&&&&&a############f&&&&&&&&&&",
    "&&&&c##########e&&&&",
    "&&&&&&&&-&&&&-4&&&-a&&b-############",
    "################",
    "#### #### #### ####",
)
# Ambiguous templates, where only the preceding keyword determines whether the value is PII.
_CONTEXTUAL_PII_TEMPLATES = {
    "card": ("################", "#### #### #### ####"),
    "phone": ("##########", "###-####", "### ### ###"),
    "ssn": ("#########",),
}
_CONTEXTUAL_NON_PII_TEMPLATES = (
    "################",
    "#### #### #### ####",
    "##########",
    "###-###-####",
    "#.#.#.##",
)


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = N_EXAMPLES,
    n_passages: int = N_PASSAGES,
    seed: int = 0,
) -> DataFrame:
    """Generate `n_examples` rows of `text` and ground-truth `spans`, with context from up to `n_passages` documents.

    Only alphabetic words are used, so passages do not introduce unlabelled PII. If `docs` is empty, the values are
    generated without a surrounding passage.
    """
    words = F.slice(
        regexp_extract_all("text", lit(r"(?<!\S)\p{L}{1,20}+[.,]?+(?!\S)"), 0), 1, 16
    )
    passages = sorted(
        row[0] for row in sample_texts(docs, n_passages).select(words).collect()
    ) or [[]]

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "text": pa.string(),
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
            }
        )
        for batch in batches:
            examples = [
                _generate_example(random.Random(f"{seed}-{row_id}"), passages)
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    ids_df = docs.sparkSession.range(n_examples, numPartitions=_N_PARTITIONS)
    spans = F.filter(
        array(struct("kind", "start", "end")), lambda span: isnotnull(span.kind)
    )
    examples_df = ids_df.mapInArrow(
        generate_batches, "text string, kind string, start int, end int"
    )
    return examples_df.select("text", spans.alias("spans"))


def _generate_example(rng: random.Random, passages: Sequence[list[str]]) -> dict:
    kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.5 else None
    has_keyword = rng.random() < 0.4
    if kind:
        templates = _PII_TEMPLATES[kind] + (
            _CONTEXTUAL_PII_TEMPLATES.get(kind, ()) if has_keyword else ()
        )
    else:
        templates = (
            _CONTEXTUAL_NON_PII_TEMPLATES
            if has_keyword and rng.random() < 0.5
            else _NON_PII_TEMPLATES
        )
    value = _fill_template(rng, rng.choice(templates))
    words = rng.choice(passages)
    keyword_prefix = rng.choice(PII_KEYWORDS.get(kind, NON_PII_KEYWORDS)) + rng.choice(
        (" ", ": ", " no. ", " is ")
    )
    n_before = rng.randint(0, len(words))
    before = " ".join([*words[:n_before], keyword_prefix if has_keyword else ""])
    after = " ".join([rng.choice(("", "", ".", ",")), *words[n_before:]])
    return {
        "text": before + value + after,
        "kind": kind,
        "start": len(before),
        "end": len(before) + len(value),
    }


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "&": lambda: f"{rng.randrange(16):x}",
        "*": lambda: str(rng.randrange(256)),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    reversed_digits = reversed(re.findall("[0-9]", value))
    checksum = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed_digits)
    )
    return value.replace("!", str(-checksum % 10))
