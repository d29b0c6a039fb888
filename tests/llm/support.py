"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64",
            text="string",
            lang="string",
            source="string",
            n_chars="int64",
        )
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "string"}),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
    "pages": pa.schema({"page_id": "int64", "url": "string"}),
    "templates": pa.schema({"license": "string", "text": "string"}),
}

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "?!", "\0", "\N{AIRPLANE DEPARTURE}" * 3]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block cells component content count guess hashed item kept key list_hit list_key listed node "
    "place pool position rank score secrets shard shingle shingles size slot statistics value WORDS"
).split()


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples of its leading columns; remaining columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name: str, rows, with_conflicts: bool = True):
    """Create a DataFrame from the rows, by default with extra columns to expose name collisions."""
    extra_columns = (
        [f"'mine' AS {column}" for column in CONFLICTING_COLUMN_NAMES]
        if with_conflicts
        else []
    )
    return (
        spark.createDataFrame(make_arrow_table(name, rows))
        .coalesce(2)
        .selectExpr("*", *extra_columns)
    )


def documents(spark, texts):
    return table(spark, "documents", enumerate(texts))


def write_corpus(folder: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> list:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_prose(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words)) + "."


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def shingle_set(tokens: list, width: int) -> set:
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def expected_component_ids(num_nodes: int, edges) -> list[int]:
    """Return, for each node, the smallest node id in its connected component."""
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids
