"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

_WORDS = "the of and a in river stone light garden window morning bread, winter. Salt Paper carry slowly über été"


def generate_prose(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(_WORDS.split()) + rng.choice(["", "", "s", "ed", "ly"])
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 345 -- 6.7",
    "  spaces   before and after  \n\n",
    "no break   wide　 space\u0085 next \x1c line",
    "ÉCOLE İstanbul ß 漢字かな 😀 \U0010fffd \x00 ▁marked▁ �",
    "it's <|endoftext|> 's  <s></s><unk> <0x41>",
    "line\nline\n \n \nline\r\nother\nline",
    "# $5 & 10% <b>*|*</b>",
    "ha " * 40,
    "x" * 3000,
    "a b c d e f a b c d e g h i j k l m n o p q r s t u v w x y z a b c d e f",
]

# Edge-case texts, a very long text, a duplicate row, one ID with two texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    (1, generate_prose(30_000, 1)),
    *[(2, generate_prose(60, 2))] * 2,
    (3, generate_prose(70, 3)),
    (3, generate_prose(80, 4)),
    (-5, generate_prose(60, 2)),
    (None, generate_prose(90, 5)),
    (None, None),
]

# Short texts that mix ASCII and Unicode whitespace with letters, symbols and special tokens.
edge_case_text_strategy = st.lists(
    st.sampled_from(
        [*" \n\t\r  　\u0085\x1c▁aeth1.'é漢😀", " ", " ", "'s", "the", "<|endoftext|>"]
    ),
    max_size=24,
).map("".join)


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(2)


def with_clashing_columns(documents: DataFrame, *names: str) -> DataFrame:
    return documents.withColumns(
        {name: documents["doc_id"].cast("string") for name in (*names, "odd.name")}
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    normalised = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalised)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting list values to tuples."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in collected_rows
    )
