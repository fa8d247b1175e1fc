"""Small inputs for the text operators. All texts are synthetic test data."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

import chicane.llm

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SYLLABLES = "ba co di fu ga he jo ki lu ma ne po ri sa tu vé wö za".split()

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "row document size digest tag node root score statistics kept n_words n_tokens token_ids host"
    " verdict slot place count first site cohort tree message_id id shard _part _parts _first"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random made-up words, a few sentences per line."""
    rng, parts = Random(seed), []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        ends_sentence = position % 9 == 0 or position == n_words
        parts.append(
            word
            + ("." if ends_sentence else "")
            + ("\n" if position % 27 == 0 else " ")
        )
    return "".join(parts).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    text = prose(seed)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(word for word in text.split()[:4] for _ in range(20)),
    ][seed % 4]


def table(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a two-partition DataFrame of null-padded rows, plus columns with colliding names."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in COLLIDING_COLUMN_NAMES:
        if name not in schema.names:
            arrow_table = arrow_table.append_column(
                name, pa.array(["x"] * len(rows), pa.string())
            )
    return spark.createDataFrame(arrow_table).coalesce(2)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(name: str, **tables: pa.Table) -> pa.Table:
    """Run the package's ``<name>.sql`` on the given tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for view_name, arrow_table in tables.items():
            connection.register(view_name, arrow_table)
        path = Path(chicane.llm.__file__).parent / "sql" / f"{name}.sql"
        return connection.sql(path.read_text()).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
