"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartilha.runtime import create_local_dataframe

SYLLABLES = "ka lo mi ne su ta ri po de va".split()

# Rows that every operator must handle: null or blank text, duplicates, a null ID and non-ASCII text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "twice the very same row of words"),
    (9004, "twice the very same row of words"),
    (9004, "another text under that id"),
    (None, "a row without an id"),
    (9005, "İß ǅ 東京 😀 é   x\x00y \x1c\x85 z <|endoftext|> it's 12 ٣  \n\n  end "),
]


def make_prose(seed: int, num_words: int = 60, syllables: list[str] = SYLLABLES) -> str:
    """Generate synthetic prose with one sentence of up to 20 invented words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]).capitalize() + "."
        for start in range(0, num_words, 20)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")
