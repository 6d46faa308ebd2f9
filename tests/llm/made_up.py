"""Synthetic texts and corpus directories for tests, including toxic and low-quality content."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
INSULTS = ("numbskull", "dimwit", "blockhead", "nincompoop")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "\x00",
    "É é ß İ 中文 😀  \x85",
    "?!",
)

# Column names that the operators use internally, and names that need quoting.
_CONFLICTING_COLUMNS = (
    *"row_key document positions position lines key hash count leads fingerprint component_id score label".split(),
    *"n_tokens n_lines token_ids block words digest payload item_id distance lists shard place lot _key a.b".split(),
)
_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with a few frequent stop words."""
    parts = []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        parts.append(
            rng.choice(["the", "of", word, word, word, word])
            + rng.choice([""] * 12 + [",", "."])
        )
    return " ".join(parts)


def insert_word(rng: random.Random, text: str, word: str) -> str:
    words = text.split(" ")
    words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            lit(f"my {name}").alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in rows.columns
        ),
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame in up to three partitions, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(_table(("doc_id", "text"), "documents", rows)).coalesce(3)
    )


def labels(spark: SparkSession, values: Iterable[int]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(map(int, values))), "doc_id long, label int"
    )


def write_corpus(corpus_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            _table(columns, table_name, rows.get(table_name, ())),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)


def odd_corpus() -> dict[str, list[tuple]]:
    """Return edge-case rows for each table, covering nulls, empty texts, duplicates, shared lines and ties."""
    rng = random.Random(1)
    footer = generate_text(rng, 15)
    item = generate_text(rng, 25)
    page = "é" * 500
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, 60)] * 3,
        *(f"{generate_text(rng, 30)}\n {footer}\r\n" for _ in range(6)),
    ]
    texts += [
        f"{generate_text(rng, 20)} {item}",
        *(insert_word(rng, generate_text(rng, 40), INSULTS[0]) for _ in range(9)),
    ]
    vectors = [None, [], [0, 0], [None, 1], [float("nan"), 1], *[[1, 2]] * 9]
    vectors += [[rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(120)]
    html_pages = [
        None,
        None,
        "",
        page,
        page,
        page,
        page[1:],
        page[1:],
        "WARC/1.1\r\n\r\n",
    ]
    return {
        "documents": [
            (doc_id, text, None, "made up", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            (i, i % 2, int(INSULTS[0] in text)) if text else (i, None, None)
            for i, text in enumerate(texts)
        ],
        "benchmark": [(0, item), (1, None), (2, "")],
        "pages": [
            (i, [None, "http://example.org/a b\r\né"][i % 2], html)
            for i, html in enumerate(html_pages)
        ],
        "embeddings": list(enumerate(vectors)),
    }


def _table(columns: Iterable[str], table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {column: TABLE_SCHEMAS[table_name][column] for column in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
