"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two  words ",
    "a a a a a a",
    "no\u00a0break\u2003wide \u3000x\x1cy \x85z",
    "ÉCOLE École école İ ß 漢字 😀 \0 \ufffd",
    "same line\nsame line\n\n \nsame line\r\nother",
    "it's <|endoftext|>\n <|endoftext|>  's </s> ### a|b 1 22 333",
]

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = "row doc count size number token key node group read page address label a.b `q`".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha ke li mé no pu ra se ti vo wu".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters (reference implementation)."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER) if lower else text or "",
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences totalling ``num_words`` random synthetic words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0 and at most three partitions."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the literal ``mine`` for each name in ``CONFLICTING_COLUMN_NAMES`` and ``extra_names``."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names))
    )


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that ``df`` has rows, unique column names and unchanged ``CONFLICTING_COLUMN_NAMES`` columns."""
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert {
        value for name in CONFLICTING_COLUMN_NAMES for value in table[name].to_pylist()
    } == {"mine"}
