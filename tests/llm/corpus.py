"""Small test corpora. All texts, including the malformed and toxic ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from tillwatch.llm.plans import DOCUMENTS_SCHEMA

SYLLABLES = {
    "aa": "ta ko mi ru sen pa lo ni ke du mar ti".split(),
    "bb": "schö gre wicht zu bär fle ung pfy qui jäh vox heb".split(),
    "cc": "да ре мо ки ту зен ла пу вей ны со жи".split(),
}

# Names that the operators use for intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "row_key stays whole score found first digest ids label kept language profile size start row"
).split()


def generate_text(seed: int, num_words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def mutate_words(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE\n",
    "12 345 !!!",
    "é é ́x ΟΔΟΣ İ ﬁ no break sep\u0085\x1c\x00end",
    "日本語のテキスト 🙂🙂 \U0010ffff",
    "<|endoftext|> it's <s> a\n\na\na",
    "x" * 3000,
    generate_text(1, 30_000),
]

# Includes null ids, a duplicate row, and two different texts with the same id.
EDGE_CASE_ROWS = [
    *[(doc_id, text, "aa") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    (None, generate_text(2), None),
    (None, None, None),
    *[(-(2**63), generate_text(3), "aa")] * 2,
    (2**63 - 1, generate_text(4), "aa"),
    (2**63 - 1, generate_text(5), "aa"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a ``documents`` DataFrame, filling omitted trailing columns with null."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def make_edge_case_documents(
    spark: SparkSession, extra_rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame of edge-case rows, with extra columns to test name collisions."""
    extra_columns = dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    return documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).withColumns(extra_columns)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()
