"""Small test corpora. All texts are synthetic, and any insults in them target no real person."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    """row doc_order doc_hash line words lines votes kept leaks contaminated toxic
    expected_severity licenses license license_sentences removed_runs removed_spans kept_bytes
    fingerprint component_id first ids queue place doc_tokens n_tokens n_words host grade runs
    collapsed_text longest node size prefix shared block digest key count phrase rank score
    shared_spans owner""".split()
)

_SYLLABLES = "ka lo mi ne su ra te vi po ñu ße dé gar tin bel os".split()


def prose(rng: random.Random, num_words: int) -> str:
    """Generate one line of synthetic words ending in a period."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def paragraphs(rng: random.Random, num_lines: int, words_per_line: int = 25) -> str:
    return "\n".join(prose(rng, words_per_line) for _ in range(num_lines))


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    row = {"doc_id": doc_id, "text": text, "lang": "en", "source": "a"}
    return row | {"n_chars": None if text is None else len(text)} | overrides


def make_documents(texts: Sequence[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: pa.Schema = SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with CONFLICTING_COLUMN_NAMES added as extra columns."""
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def edge_case_texts() -> list[str | None]:
    """Return null, empty and blank texts, texts with unusual characters, and one very long text."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "ÉCOLE Two",
        "nul\0byte no\xa0break    🏡 é İß don't <|endoftext|> 1,5.  end ",
        paragraphs(random.Random(0), 1500, 20),
    ]


def edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, a duplicate row, and two texts sharing an id."""
    first, second, third = (paragraphs(random.Random(seed), 4) for seed in (11, 12, 13))
    return [
        make_document(None, None, lang=None, source=None),
        make_document(None, third, source=None),
        make_document(1, first, lang=None),
        make_document(1, first, lang=None),
        make_document(1, second),
    ]
