"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartwright.llm.corpus import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor base bits checksum component_id count directory end fingerprint groups keep key label
    length listed n offset pairs partition passages perplexity piece position rank row score
    signature spans start term toxic trusted word words
""".split()

_SYLLABLES = "ka lo mi nu pe ra si to vé zü".split()
_WORDS = [a + b + c for c in ["", *_SYLLABLES] for a in _SYLLABLES for b in _SYLLABLES]


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, len(_WORDS) + 1)]
    return " ".join(random.Random(seed).choices(_WORDS, weights, k=n_words))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from rows of id, text and any extra string columns.

    ``CONFLICTING_COLUMNS`` are added to expose column name collisions.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    return spark.createDataFrame(table).coalesce(2).withColumns(conflicting_columns)


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus data folder. Rows may omit trailing columns, and omitted tables are empty."""
    arrow_types = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string()}
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = map(str.split, ddl.split(","))
        schema = pa.schema(
            [(column, arrow_types[sql_type]) for column, sql_type in columns]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_texts(data_dir: str) -> dict[int, str]:
    """Read document texts keyed by id in ascending order, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def collect_by_id(result: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = result.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def positions_to_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    positions = set(positions)
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return list(zip(starts, ends))
