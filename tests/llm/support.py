"""Synthetic corpora and helpers for testing the corpus operators."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.functions.literals import create_local_dataframe

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu na shi po le ya wo ke zu".split(),
    "bb": "sch ung ber ein ach lich ver keit tz pf ö ü".split(),
    "cc": "ра но ти ска ве до жи му пол ень".split(),
}

# Edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "it's we're they've I'll he'd 'r 'l 'v ''s 'Re !'s  's\n's '",
    "tabs\t\tand  spaces   \r\n end  x  y\u0085z\x1c\x0b\x0c ",
    "naïve café Ünï İß ǅ 数字１２３ ٣ ½ é 🙂🙂 \U0010ffff",
    "\x00nul\x00 \x7f ▁ <unk> <s>",
    "<|endoftext|>",
    "before <|endoftext|><|endoftext|> after  <|endoftext| '<|endoftext|>s",
    "a" * 3000,
    "ab" * 1500 + "c" + "-" * 1000 + " " * 700 + "x" + "0" * 900,
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{lang} {seed}")
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(num_words)
    ).rstrip()


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a three-partition DataFrame of texts, using each text's index as ``doc_id``."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3, "doc_id")


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id").column(1).to_pylist()


def ids(df: DataFrame) -> list[int]:
    """Collect all ``doc_id`` values in ascending order, with nulls last."""
    return df.select("doc_id").toArrow().sort_by("doc_id")["doc_id"].to_pylist()
