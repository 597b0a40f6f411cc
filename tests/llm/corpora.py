"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row key hash size weight shard slot before kept start length copies host rest lines a.b".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def corpus(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a DataFrame of documents with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    )
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def generate_text(seed: object, num_words: int) -> str:
    """Generate lines of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(str(seed))
    syllables = ["ka", "lo", "mi", "té", "sun", "or", "ba", "ne", "ßi", "du"]
    words = [
        "".join(syllables[int(digit)] for digit in str(int(5000 ** rng.random())))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).rstrip()


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


EDGE_CASE_DOCS = [
    Doc(9001, None),
    Doc(9002, ""),
    Doc(9003, " \t\n\x0b\r\n"),
    Doc(9004, "one", None, None),
    Doc(9005, "ONE\n", "", ""),
    Doc(
        9006,
        "naïve 日本語 🙂 \xa0x\x00y\x1f \x85z İß <|endoftext|> it's \n\n  a\N{COMBINING ACUTE ACCENT}",
    ),
    Doc(9007, generate_text("long", 30_000)),
    Doc(9008, "a" * 3000),
    Doc(9009, "again " * 700 + "done"),
    Doc(None, generate_text("nameless", 150)),
    Doc(None, None, None, None),
    Doc(9010, generate_text("twice", 160)),
    Doc(9010, generate_text("twice", 160)),
    Doc(9010, generate_text("same id", 140), "de", None),
    Doc(-(2**63), generate_text("lowest id", 90)),
    Doc(2**63 - 1, generate_text("nameless", 150)),
]
