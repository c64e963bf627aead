"""Test documents and helpers for the text operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from hashlib import sha256
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words, with shorter words occurring more often."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() for start in range(0, words, 9)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, chosen by the seed."""
    words = prose(seed).split()
    return ["### ".join(words), " | ".join(words), " ".join(words[:1] * 70)][seed % 3]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ẞ K",
    "no break space\x1cand\x85more",
    "nul\x00inside 😀 emoji 日本語のテキスト",
    "  leading and trailing  \n\n",
    "same line\nsame line\n\n\nsame line\r\nsame line ",
    "▁marker ▁▁ <s> </s> <unk> <0x41> �",
    "x" * 30_000,
    "again and " * 300,
    prose(0, 60_000),
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with multiple partitions."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns ordered by ``doc_id``, as tuples or as scalars for a single column."""
    rows = df.select("doc_id", *columns).toArrow().sort_by("doc_id").to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        for row in rows
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def write_corpus(output_dir: Path, **tables: Iterable[Any]) -> str:
    """Write the corpus tables as Parquet files. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_column_by_doc_id(
    data_dir: str, table_name: str, column: str
) -> dict[int, Any]:
    """Read a column of ``documents`` or ``labels`` into a dict keyed and ordered by ``doc_id``."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet")).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))
