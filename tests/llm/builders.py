"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.session import create_small_df

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "packed size row group order kept Score n_words n_lines token_ids doc own id copies target "
    "shard slot lines dropped counts _slice _row_group a.b"
).split()


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_COLUMNS if name not in rows.columns]
    return rows.selectExpr("*", *(f"'theirs' AS `{name}`" for name in extra_columns))


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, with little overlap between different seeds."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def edge_case_documents() -> list[tuple]:
    """Return ``doc_id, text, lang, source`` rows with nulls, duplicates, empty and long texts."""
    footer = "\n Subscribe to our letter \n"
    return [
        *(
            (
                n,
                generate_text(n, 80) + footer + generate_text(-n, 20),
                "en",
                f"site{n % 2}",
            )
            for n in range(10, 30)
        ),
        (1, None, "en", "site0"),
        (2, "", None, None),
        (3, " \t\n\x0b\r\n", "en", None),
        (
            4,
            "Ünḯcódé ΟΔΟΣ 😀 it's <|endoftext|> a b #1 <b>\nsame\nsame\n \n ",
            "de",
            "É",
        ),
        (5, generate_text(5, 60_000), "en", "site1"),
        (6, "x" * 50_000, "en", "site0"),
        (7, generate_text(7, 70), "en", "site0"),
        (7, generate_text(7, 70), "en", "site0"),
        (7, generate_text(77, 70), "en", "site1"),
        (8, generate_text(7, 70) + " more", "en", "site1"),
        (9, "go go go go stop " * 20, "en", "site1"),
        (None, generate_text(7, 70).upper(), "en", "site0"),
        (None, None, None, None),
    ]


def write_corpus(data_dir: Path, *, empty: bool = False) -> str:
    """Write the four corpus tables with edge-case rows (none if ``empty``) and unused columns."""
    page = "<p>" + generate_text(0, 40) + "</p>"
    vectors = [(n, [n % 3 - 1.0, n % 5 / 7, -0.01]) for n in range(0, 100, 2)]
    vectors += [
        (100, None),
        (120, [1, None, 1]),
        (140, [float("nan"), 0, 0]),
        (160, [0] * 3),
    ]
    tables = {
        "documents": (
            {
                "doc_id": "int64",
                "text": "str",
                "lang": "str",
                "source": "str",
                "n_chars": "int64",
            },
            [(*row, row[1] and len(row[1]) or None) for row in edge_case_documents()],
        ),
        "labels": (
            {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
            [(n, int(n > 9), int(n == 9)) for n in range(30)]
            + [(7, 1, None), (None, 1, 1)],
        ),
        "embeddings": (
            {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
            vectors,
        ),
        "pages": (
            {"page_id": "int64", "url": "str", "html": "str"},
            [(n, f"http://example.org/{n}", page) for n in (3, 2, 2, None)]
            + [
                (4, None, None),
                (5, "", ""),
                (6, "a\r\nb: ü", "é" * 49),
                (7, "", "é" * 49),
            ]
            + [
                (8, "", "é" * 50),
                (9, "", "é" * 50),
                (10, "", generate_text(1, 100_000) + "\r\n\r\n"),
            ],
        ),
    }
    for name, (column_types, rows) in tables.items():
        records = (
            [] if empty else [dict(zip(column_types, row, strict=True)) for row in rows]
        )
        schema = pa.schema(column_types | dict.fromkeys(CLASHING_COLUMNS, "str"))
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
