"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import Rows, collect_rows

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Intermediate column names used by the operators, plus names that require quoting.
CLASHING_NAMES = [
    *"key _key _KEY_ _key_hash _fields _rank _row _found _edits _overlap _plan _quality".split(),
    *"count digest node root bucket offset order draw value kind start quality features".split(),
    "a.b",
    "back`tick",
]


def prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def table(rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate rows and duplicate IDs."""
    return [
        (1, prose(1, 80), "en", "web"),
        (1, prose(1, 80), "en", "web"),
        (1, prose(2, 80), "en", "web"),
        (None, prose(3, 80), "en", "books"),
        (None, None, None, None),
        (4, None, "en", "web"),
        (5, "", None, "web"),
        (6, " \t\r\n", "de", None),
        (7, prose(7, 40_000), "en", "books"),
        (8, "é" * 70_000, "fr", None),
        (-9, "Ünïcode 字 😀 \0 text", "fr", ""),
    ]


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    extra_columns = {name: F.lit("mine") for name in (*CLASHING_NAMES, *extra_names)}
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def collect_checking_passthrough(result: DataFrame) -> Rows:
    """Collect rows, asserting that column names are unique and clashing columns are unchanged."""
    rows = collect_rows(result)
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)
    return rows


def read_parquet_rows(data_dir: str, name: str) -> Rows:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def texts_by_id(data_dir: str) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(data_dir, "documents")
        )
    )
