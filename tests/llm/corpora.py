"""Small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.llm.corpus import SCHEMAS
from starsift.sources.tables import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_salt",
    "class_id",
    "copies",
    "count",
    "digest",
    "end",
    "fold",
    "ids",
    "keep",
    "kept",
    "key",
    "row",
    "size",
    "spans",
    "start",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\x00bytes\x00\x00 and\x1cseparators",
    "no\u00a0break \u00a0 \u2003wide\u3000 spaces\u0085 \u2028\n",
    "Ame\u0301lie, AMÉLIE. ΟΔΟΣ İ 漢字 😀😀 it's  we'll , .\u0301",
    "a <|endoftext|> inside,<|endoftext|>. 3.14 1,000",
    "x" * 700,
    "ha " * 300,
    "tick tock " * 150,
)

_SYLLABLES = ("ka", "lo", "mi", "né", "su", "tra", "ben", "or", "il", "zu", "pe", "ö")


def prose(n_words: int, seed: int) -> list[str]:
    """Generate random words from a synthetic vocabulary in which short words are more frequent."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))
        for _ in range(n_words)
    ]


def apply_random_edits(words: Sequence[str], n_edits: int, seed: int) -> list[str]:
    edited = list(words)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        edited[position] = f"edit{seed}x{position}"
    return edited


def make_edge_case_corpus() -> list[tuple[int, str | None]]:
    """Build a corpus of edge-case texts, exact and near duplicates, and one very long text.

    A third of the rows contain a shared passage.
    """
    rng, passage = random.Random(5), prose(60, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:2],
        EDGE_CASE_TEXTS[3],
        EDGE_CASE_TEXTS[-1],
    ]
    for seed in range(10, 70):
        words = prose(rng.randrange(5, 200), seed)
        if seed % 2:
            position = rng.randrange(len(words))
            words[position:position] = passage[: rng.choice((19, 20, 21, 60))]
        texts.append(
            "".join(word + rng.choice([" "] * 8 + ["\n", "  "]) for word in words)
        )
        if seed % 6 == 0:
            texts += [
                texts[-1],
                "\t".join(words),
                " ".join(apply_random_edits(words, 1, seed)),
            ]
    texts.append(" ".join(prose(70_000, 2) + passage + prose(40, 2)))
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rng.shuffle(ids)
    return list(zip(ids, texts, strict=True))


def make_documents_df(spark, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text, language, source) rows, padding short rows with nulls."""
    padded = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_small_dataframe(spark, padded, SCHEMAS["documents"])


def make_edge_case_documents_df(spark, rows: Sequence[tuple]) -> DataFrame:
    """Like `make_documents_df`, plus a null-id row and columns that collide with internal names."""
    df = make_documents_df(spark, [*rows, (None, "a row without an id " * 30)])
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clutter")))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def read_texts(data_dir: str) -> list[tuple[int, str | None]]:
    table = run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    return list(zip(*table.to_pydict().values(), strict=True))
