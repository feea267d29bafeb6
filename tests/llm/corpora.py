"""Builders for small test corpora. All languages and words are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_df
from tests.comparing import read_sql_file

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "ka ri tus mek sol van pir dun lok tar".split(),
    "south": "ba lo mia ne ção ze fu gué xa ji".split(),
    "east": "да ни ков ме ст ру жи ло вы ча".split(),
}

LONG_TEXT = "karitus meksol vanpir. " * 30_000

EDGE_CASE_DOCUMENTS = [
    (9001, None, None, None),
    (9002, "", "north", "web"),
    (9003, " \t\n", "north", None),
    (9004, "12 345 !?", None, "web"),
    (9005, LONG_TEXT, "north", "web"),
    (9006, "tarlok dunka", "north", "web"),
    (9006, "tarlok dunka", "north", "web"),
    (None, "solvan ritus mekpir", "north", "web"),
    (None, None, None, None),
]


def words(random: Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, num_words: int, language: str = "north") -> str:
    tokens = words(random, num_words, language)
    sentences = [tokens[start : start + 9] for start in range(0, num_words, 9)]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def mutate_text(random: Random, text: str, num_replacements: int) -> str:
    tokens = text.split()
    for index in random.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{random.getrandbits(40)}"
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def texts(spark: SparkSession, corpus: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(corpus)).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "a.b c"))
    )


def write_tables(output_dir: Path, **tables: tuple[str, Iterable]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def run_reference_sql(query_name: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(read_sql_file(query_name)).to_arrow_table()


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
