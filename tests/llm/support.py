"""Helpers for building small test corpora. All text, including the insults, is synthetic."""

import random

from pyspark.sql import DataFrame

from tests.support import records
from upkeep.functions.frames import create_literal_df

INSULTS = ("blorf", "snarg", "gribble", "wretchum")
SYLLABLES = {
    "north": "ka ri to nu ska vel hin ost".split(),
    "south": "ma lo ción que za del pé ña".split(),
    "east": "ко ра ни сто да ль же мо".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score label fold lane root fingerprint component_id identity row others digest spans passages "
    "length piece start offset sequence_id item_id containment metadata findings language rank"
).split()


def generate_prose(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate random sentences in a synthetic language."""
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def add_insults(rng: random.Random, text: str, count: int = 3) -> str:
    words = text.split()
    for _ in range(count):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_corpus(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_literal_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def make_labels(spark, labels) -> DataFrame:
    """Create a labels DataFrame with sequential ids starting at 0."""
    return create_literal_df(spark, list(enumerate(labels)), "doc_id bigint, label int")


def make_edge_case_rows(target_text: str) -> list[tuple]:
    """Return rows with null, empty and blank texts, plus rows containing ``target_text``.

    The target appears after a very long text, in two duplicate rows, and in a row with a null id.
    """
    long_text = generate_prose(random.Random(0), 150_000)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, f"{long_text}\n{target_text}")]
    return [*rows, (4, target_text), (4, target_text), (None, target_text)]


def make_edge_case_corpus(spark, target_text: str) -> DataFrame:
    """Create a DataFrame from `make_edge_case_rows` with extra columns.

    The extra columns cover conflicting names, a dotted name and a map type.
    """
    extra_columns = [f"'kept' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b")]
    df = create_literal_df(
        spark, make_edge_case_rows(target_text), "doc_id bigint, text string"
    )
    return df.selectExpr(
        "*", *extra_columns, "map(1, 2) AS details", "bigint(NULL) AS n_chars"
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows in ascending ``key`` order, nulls last."""
    return sorted(records(df), key=lambda row: (row[key] is None, row[key]))


def column(df: DataFrame, name: str, key: str = "doc_id") -> list:
    """Collect one column's values in `collect_sorted` order."""
    return [row[name] for row in collect_sorted(df, key)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
