"""Small test corpora and helpers. All text is synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from docloom.llm.tables import SCHEMAS
from docloom.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two\nWORDS",
    "no\u00a0break\u2003em\x1cfile\x85next\u2028line",
    "ÉCLAIR İstanbul ΟΔΟΣ e\u0301 \u0301 straße 漢字 😀 \x00 nul",
    "it's <|endoftext|>x<|ENDOFTEXT|> <|startoftext|> 12,345.6 ...!!! aaaaaaaaa '''s",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "the an er in on re sh tion ble ou ü é".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Build (doc_id, text, source) rows with duplicate texts, passages and lines, a long text, and null or duplicate IDs."""
    passage = generate_text(0, 60)
    line = "A Line That Many Documents Share"
    texts = [generate_text(seed, 30 + 7 * seed) for seed in range(1, 40)]
    texts += [texts[5]] * 20 + [
        texts[30] + " more",
        texts[30].upper(),
        f"{passage} {passage}",
        "ha " * 100,
    ]
    texts += [
        f"{generate_text(seed, 25)} {passage}\n \t{line.lower()}\r\nshort\n{line}"
        for seed in range(50, 60)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(99, 30_000), "x" * 20_000]
    random.Random(1).shuffle(texts)
    sources = ["web", "web", "web", "Books", "écrits", None]
    rows = [(7 * i - 100, text, sources[i % 6]) for i, text in enumerate(texts)]
    rows += [(-500, f"{generate_text(70, 40)}\n{line}", "web")] * 2 + [
        (-500, generate_text(70, 50), "tiny"),
        (2**62, passage, None),
    ]
    return (
        rows
        + [(None, generate_text(71, 40), "web")] * 2
        + [(None, passage, None), (None, None, None)]
    )


def documents(spark, rows):
    """Create a ``documents`` DataFrame with three partitions from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, next(iter(source), None), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return create_small_df(spark, full_rows, SCHEMAS["documents"]).repartition(3)


def run_duckdb_query(docs, sql: str) -> Counter:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return Counter(connection.sql(sql).fetchall())


def collect_row_counts(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
