"""Synthetic documents and pages for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pixelmill.llm.corpus import SCHEMAS
from pixelmill.sources.tables import create_small_dataframe

_SYLLABLES = "ka lo mi ren tu sa ve dor pi né ül ça qui zo ba".split()

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "digest",
    "fingerprint",
    "n_tokens",
    "kept",
    "host",
    "score",
    "domain",
    "epoch",
    "identity",
    "payload",
    "assessment",
    "secrets",
    "start",
    "count",
    "_salt",
    "key",
    "rank",
    "weight",
    "serial",
    "partition",
    "block",
    "depth",
    "pos",
    "id",
)


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate lines of random sentences with almost no repeated words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    separators = {9: ". ", 19: ". ", 29: ".\n"}
    return (
        "".join(
            word + separators.get(i % 30, " ") for i, word in enumerate(words)
        ).rstrip(". \n")
        + "."
    )


BENCHMARK_ITEM = generate_text(900, 40)
LONG_TEXT = generate_text(901, 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "\x00 nul \x1c and\x85other\xa0spaces\N{EM SPACE}here",
    "😀 astral 𝒳 letters, İstanbul ΟΔΟΣ and e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    "日本語の文章です。句読点もあります。",
    "it's <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> 12,345.6 don't!!",
    "again " * 500,
    "z" * 30_000,
    LONG_TEXT,
]


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def make_pages_df(spark: SparkSession, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS["pages"]).repartition(3)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, edge-case texts, and duplicate texts, rows and IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed) for seed in range(30)),
        generate_text(3),
        generate_text(4) + "\n" + BENCHMARK_ITEM,
    ]
    languages = ("en", "de", None)
    sources = ("src0", "src15", None, "new")
    docs = [
        (i, text, languages[i % 3], sources[i % 4], None)
        for i, text in enumerate(texts)
    ]
    docs += [docs[20], docs[20], (21, generate_text(100), "en", "src0", 1), (None,) * 5]
    docs += [(None, generate_text(seed), "en", "src0", 1) for seed in (101, 102, 5)]
    html = [text and f"<nav><a href=/>Home</a></nav><p>{text}</p>" for text in texts]
    urls = [
        None,
        "",
        "no scheme",
        "http://A.Example.ORG/en/1\r\nX: é",
        "https://example.com/de/" + "x" * 5000,
    ]
    pages = [(i, urls[i % 5], page) for i, page in enumerate(html)]
    pages += [pages[20], (None, None, None), (None, urls[3], html[21])]
    return {
        "documents": docs,
        "pages": pages,
        "benchmark": [
            (0, BENCHMARK_ITEM),
            (0, BENCHMARK_ITEM),
            (None, ""),
            (2, None),
            (3, "?"),
        ],
    }


def write_tables(
    spark: SparkSession, output_dir: Path, tables: dict[str, list[tuple]]
) -> str:
    for name, schema in SCHEMAS.items():
        table = create_small_dataframe(spark, tables.get(name, []), schema).toArrow()
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
