"""Synthetic test corpora and reference implementations of logic shared by several operators."""

import random
import re
import zlib

import duckdb
import pyarrow as pa

from tests.support import collect_rows
from wickflow.llm import sql
from wickflow.sources.inputs import get_input_path

# Names that collide with the operators' internal columns, including case variants.
CONFLICTING_COLUMNS = "id key row size group digest Root _key _row _lane _found _computed _identity _encoded _names a.b".split()


def random_text(seed, n_words, vocabulary=5000):
    """Generate a reproducible text of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, duplicate rows, and duplicate or null IDs."""
    duplicate_text = random_text("same", 30)
    texts = [
        None,
        "",
        " \t\n",
        "\n\n",
        "x",
        "Ünï 星 😀\x00 é b",
        "y" * 70_000,
        random_text("long", 60_000),
        duplicate_text,
        duplicate_text,
    ]
    return [
        *enumerate(texts),
        (8, duplicate_text),
        (0, None),
        (4, random_text("other", 20)),
        (None, duplicate_text),
        (None, random_text("none", 9)),
    ]


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples or plain texts."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def extract_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def run_sql(data_dir, name):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "benchmark"):
            connection.read_parquet(get_input_path(data_dir, table)).create_view(table)
        return collect_rows(connection.sql(sql.load_statement(name)).to_arrow_table())
