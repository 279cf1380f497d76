"""Small test corpora and pure-Python reference implementations of shared operator logic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

# All texts in these tests are synthetic.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One TWO",
    "Écrit écrit ÉCRIT straße İ 😀 \u00a0 x\u2003y",
    "nul\x00byte\x1cand\x85controls",
    "  padded, on both sides  ",
    "again " * 3000,
    "x" * 50_000,
]

# Column names that the operators use internally.
CLASHING_NAMES = """
    row key size score count copies doc others pieces kind shard slice rank base_score n_tokens
    secrets replaced section offset text_hash set_id quota target dimension passage a.b
""".split()


def table(rows, schema_ddl):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema_ddl=DOCUMENT_COLUMNS):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    return spark.createDataFrame(table(rows, schema_ddl), schema_ddl)


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def with_edge_case_rows(rows):
    """Return ``rows`` plus the edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, start=1_000_000))
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (rows[1][0], "another text"),
        (None, rows[2][1]),
    ]


def generate_words(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def split_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def read_sample_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def query_duckdb(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return connection.sql(sql).fetchall()


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
