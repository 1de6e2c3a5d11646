"""Small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shardfit.operators.lookups import small_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc_rank doc_print row row_id key_range place position node root anchor first size start ids repeats paragraph "
    "words features verdict shard SLOT removed n_words score overlap license component_id odd.name"
).split()

SYLLABLES = {
    "aa": "ka ti ro mu sen ne lo pa vi ta kin su".split(),
    "bb": "sch ung ein ber gel ich ver ach ne ta keit zu".split(),
    "cc": "eau oi é que tion ent ai lo pa ç eux ier".split(),
    "dd": "ко ми на ст ро вы да ле ть пр ов ни".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words grouped into sentences and lines."""
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0] for word in words
    ).rstrip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    clashing: bool = False,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    df = small_table(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    extra_columns = [
        lit("extra").alias(name) for name in CONFLICTING_COLUMNS if clashing
    ]
    return df.select("*", *extra_columns).repartition(partitions)


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))


def assert_preserves_input(
    result: DataFrame, docs: DataFrame, *added_columns: str
) -> None:
    """Assert that the result has exactly the input columns and the added columns, without duplicates."""
    assert sorted(name.lower() for name in result.columns) == sorted(
        {name.lower() for name in [*docs.columns, *added_columns]}
    )


LONG_TEXT = generate_text(1, 30_000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "12 34 !!", None),
    (6, "naïve café 日本語 😀 \x00\x1c é <|endoftext|> İstanbul ΟΔΟΣ it's #$%&|<*>"),
    (7, LONG_TEXT),
    (-8, generate_text(8, 90)),
    (9, generate_text(9, 70)),
    (9, generate_text(9, 70)),
    (9, generate_text(9, 70)),
    (10, generate_text(10, 60)),
    (10, generate_text(11, 80, "bb"), "bb", None),
    (None, generate_text(12, 60)),
    (None, None),
    (2**62, generate_text(8, 90)),
]
