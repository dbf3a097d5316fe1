"""Small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from starledger.jobs import equivalent_sql
from tests.support import assert_rows_equal, make_df, sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  words \n",
    "a\u00a0b \u2003 c\u0085 d\x1c e\x00f \u3000 \n g",
    "Ünïcödé 🎸🎸 字 ▁ ▁▁x \ufffd é\u0301 İß",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "<s> </s> <unk> <0x41> <|endoftext|>  <|endoftext|> it's 12345 ### <a|b>",
    "x" * 30_000,
    "again " * 3000,
    " " * 100 + "\n" * 40,
]

CONFLICTING_COLUMNS = (
    "key",
    "size",
    "score",
    "spans",
    "identity",
    "n_words",
    "ids",
    "kept",
    "_0",
    "secrets",
)
EDGE_CASE_SCHEMA = "doc_id long, text string, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    rows += [
        rows[4],
        (3, "another text under that id"),
        (None, "no id at all"),
        (None, None),
    ]
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def generate_adversarial_texts(rng: random.Random, count: int) -> list[str]:
    """Generate short random strings that exercise tokenizer edge cases."""
    fragments = [
        *"aet in.'s1▁é字🎸\n\t\r\u00a0\u2003\x00-=",
        " ",
        "  ",
        "the",
        "ing",
        "aaa",
        "====",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def make_documents_df(spark, texts):
    return make_df(spark, enumerate(texts), "doc_id long, text string").coalesce(2)


def read_sample_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(sample_folder(scale) / f"{table}.parquet").to_pylist()


def read_sample_texts(scale: str = "sf0.001") -> list[str]:
    return [row["text"] for row in read_sample_rows(scale, "documents")]


def assert_matches_sql(spark, job) -> None:
    """Assert that a job matches its equivalent SQL, run in DuckDB, on the sample documents."""
    folder = sample_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        assert_rows_equal(
            job(spark, folder), connection.sql(equivalent_sql(job)).fetchall()
        )
