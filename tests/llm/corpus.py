"""Helpers for building small test corpora. All texts, pages and vectors are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tiffin.llm.tokenizing import resolve_tokenizer_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu ne sa lo pi".split(),
    "bb": "schu berg ün sto wa zel".split(),
    "cc": "да ло ми ру не".split(),
}


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(Random(0), 60_000)
# Null, empty, whitespace-only and very long texts; a null id; a duplicate row; and an id with two different texts.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (None, "no id at all"),
    (5, "said twice"),
    (5, "said twice"),
    (6, "one text"),
    (6, "and another, 漢字 🙂 \0"),
]


def table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: pa.Schema = DOCUMENTS_SCHEMA,
    clashing: str = "",
) -> DataFrame:
    """Build a DataFrame from tuples, adding a column for each name in ``clashing`` to test name collisions."""
    return spark.createDataFrame(table(rows, schema)).select(
        "*", *(lit("clash").alias(name) for name in clashing.split())
    )


def write_data_dir(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(query: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()


def reference_token_ids(
    tokenizer_file: str, texts: Iterable[str | None], eos_token_id: int
) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library and append the EOS token id."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}
