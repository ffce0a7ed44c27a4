"""Synthetic documents and vectors for tests, including deliberately malformed data."""

from __future__ import annotations

import random
import re
import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.sources.tables import create_typed_df
from tests.made_up import INF, NAN

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "vo"],
    "bb": ["sch", "ür", "ein", "pf", "ung", "äch", "tz"],
    "cc": ["жи", "ра", "до", "ны", "вел", "ст", "ко"],
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "carried",
        "key",
        "size",
        "row",
        "rank",
        "Score",
        "predicted",
        "ids",
        "lines",
        "dropped",
    ),
    *(
        "n_lines",
        "shard",
        "slot",
        "offset",
        "salt",
        "slice",
        "one",
        "group",
        "result",
        "a.b",
    ),
)


def prose(seed: int, words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words from the language's syllables."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in tokens
    ).capitalize()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text, corrupted with all caps and exclamation marks or with symbols."""
    text = prose(seed, words)
    return text.upper().replace(" ", "!! ") if seed % 2 else text.replace(" ", "### ")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "1234 ... 5678",
    "one",
    "ONE",
    "Ünï cödé 日本語のテキスト 🙂🙂 İ x y 　z é \x00\x1c\x85",
    "it's  we'll   <|endoftext|> \n\n they'RE \n x  ",
    "x" * 30_000,
    "again " * 2_000,
    prose(0, 60_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return `EDGE_CASE_TEXTS` as rows, plus a duplicate row and duplicate, null and negative IDs."""
    text = prose(1, 40)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text),
        (50, text),
        (50, "other"),
        (None, "no id"),
        (-7, text),
    ]


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns defined in `extra_ddl`."""
    return create_typed_df(
        spark, rows, f"doc_id long, text string{extra_ddl and ', ' + extra_ddl}"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, *replaced: str) -> None:
    """Assert that each of `CONFLICTING_COLUMNS` appears once, unchanged unless in `replaced`."""
    names = [name.lower() for name in result_df.columns]
    row = result_df.first().asDict()
    assert len(names) == len(set(names))
    assert {
        name.lower() for name in CONFLICTING_COLUMNS if row.get(name) != name
    } == set(replaced)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: str | None) -> list[str]:
    """Lowercase the text and split it on ASCII whitespace, as a reference tokenizer."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def make_vector_rows(count: int, dim: int = 16, seed: int = 0) -> list[tuple]:
    """Generate random vectors of roughly unit norm; every seventh is a duplicate of the first."""
    matrix = np.random.default_rng(seed).normal(0, dim**-0.5, (count, dim))
    matrix[::7] = matrix[0]
    return list(enumerate(matrix.tolist()))


INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [NAN, 1.0]),
    (-4, [-INF]),
    (None, [1.0]),
]


def make_vectors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with `vec_id`, `embedding` and the conflicting columns."""
    return with_conflicting_columns(
        create_typed_df(spark, rows, "vec_id long, embedding array<double>")
    )
