"""Texts for the corpus tests. All words are made up for the tests."""

import random
import string

import duckdb

from tests.support.compare import arrow_to_records

# Null, empty, whitespace-only, non-alphabetic, single-character and non-ASCII texts.
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "1 2 3 !", "a", "\0", "naïve 𝄞 中文 x"]


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object) -> str:
    """Generate random text that is unlikely to share word n-grams with other seeds."""
    return " ".join(generate_words(count, seed))


def replace_words(text: str, positions: range | list[int], seed: object) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split()
    for position, word in zip(positions, generate_words(len(positions), seed)):
        words[position] = f"{word}{position}"
    return " ".join(words)


def query_corpus(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a corpus directory."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return arrow_to_records(connection.sql(sql).to_arrow_table())
