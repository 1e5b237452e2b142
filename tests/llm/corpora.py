"""Small synthetic corpora for the tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Docs = list[tuple[int | None, str | None]]

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "key rank row text_id first_id copies spans score label draw size n_tokens n_removed n_words "
    "kept_text removed_spans component_id is_first node found digest payload coverage length group"
).split()

_SYLLABLES = "ka lo mi nu pe ra si to vu ze bé dü ño fa gi".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    tokens = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def edge_case_docs() -> Docs:
    """Build a corpus of nulls, blanks, duplicates (IDs, rows, texts, passages), and long and periodic texts."""
    rng = random.Random(7)
    duplicate_text, passage, same_id_text, shared_line = (
        random_text(rng, n_words) for n_words in (120, 60, 70, 9)
    )
    long_text = random_text(rng, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, duplicate_text),
        (None, random_text(rng, 50) + " " + passage),
        (4, "short"),
        (5, "short"),
        (6, "SHORT"),
        (7, "no break space \x00 nul 😀 é İ ß <|endoftext|>  ~ ~  it's\n\n end "),
        (8, same_id_text),
        (8, same_id_text),
        (8, same_id_text + " and more"),
        (-9, f"{random_text(rng, 40)}\n{passage}\t{random_text(rng, 40)}"),
        (2**40, f"{passage}  {passage}"),
        (10, long_text),
        (11, f"{random_text(rng, 5)} {long_text[50_001:90_000]}"),
        (12, "a" * 40_000),
        (13, "la " * 3000),
        (14, "a" * 70 + " " + "la " * 36),
        (15, random_text(rng, 300)),
        (16, f"{'ho ' * 36}{random_text(rng, 40)} {'tick tock ' * 19}"),
        *((20 + n, duplicate_text) for n in range(6)),
        *((30 + n, apply_random_edits(rng, duplicate_text, n % 5)) for n in range(30)),
        *(
            (100 + n, f"{random_text(rng, 12)} {shared_line} {random_text(rng, 12)}")
            for n in range(70)
        ),
    ]


def make_df(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to test for name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(rows, schema).coalesce(3).withColumns(extra_columns)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row of the selected columns."""
    table = df.select(*columns).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))
