"""Small corpus builders and brute-force reference implementations. All test texts are synthetic."""

import os
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.queries import TOKENIZER
from tests.samples import create_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vo")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a  b\r\n c \u00a0d\u3000 e",
    "東京 😀 it's <|endoftext|> 12",
]


def prose(rng: Random, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_text_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one with a dotted name."""
    return df.select("*", *(F.lit("clutter").alias(name) for name in (*names, "a.b")))


def load_reference_tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: Iterable[str | None], name: str = TOKENIZER
) -> list[list[int]]:
    tokenizer = load_reference_tokenizer(name)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
