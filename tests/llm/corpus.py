"""Synthetic test corpora and helpers for the operators' brute-force reference implementations."""

import random
from pathlib import Path

import duckdb
from pyspark.sql.functions import create_map, lit

from subtally.schemas import LONG, STRING, Table
from tests.support import create_df

DOCUMENTS = Table.of(
    "documents", doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
LABELS = Table.of("labels", doc_id=LONG, toxic=LONG)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "node",
    "group",
    "size",
    "salt",
    "doc_order",
    "kept",
    "offset",
)


def words(count, seed, vocabulary=5_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(count, seed, vocabulary=5_000):
    return " ".join(words(count, seed, vocabulary))


def doc(doc_id, text, lang="en", source="web"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source} | {
        "n_chars": None if text is None else len(text)
    }


def with_conflicting_columns(df):
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"odd.name": create_map(lit("a"), lit(1))})


def create_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns that operators must tolerate."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS, rows))


def sort_by_id(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "pages"):
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]
