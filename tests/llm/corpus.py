"""Corpus tables for the tests. All texts, pages and keys are synthetic."""

import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.sources.literals import to_struct_type
from spokehouse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "node root row content bucket load slot hash bytes line position batch digest payload copies original lot "
    "Score predicted kept n_lines n_words spans secrets shard n_tokens piece_ids a.b "
    "_result _findings _key _lines _dropped _bucket _slot _entry _content _before"
).split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ta ne ri so lu mé ka do vin der ña the on ing".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, duplicate rows and IDs, ties, and empty, wordless or very long texts."""
    benchmark_text = generate_text(30, 1)
    body = generate_text(200, 2)
    footer = "All rights are made up"
    long_text = "\n".join(
        [
            *(generate_text(12, seed) for seed in range(100, 2100)),
            footer,
            benchmark_text,
        ]
    )
    texts = [
        (1, f"{body}\n{footer}"),
        (1, f"{body}\n{footer}"),
        (1, generate_text(50, 3)),
        (2, f"{replace_random_words(body, 1, 4)}\n \t{footer.upper()}\r\n{footer}"),
        (3, None),
        (4, ""),
        (5, " \n\n!?"),
        (None, f"{generate_text(40, 5)}\n{footer}"),
        (None, generate_text(40, 5)),
        (None, None),
        (6, benchmark_text.upper()),
        (7, f"two Words\x00😀 ▁ {generate_text(60, 6)} token = 'made-up-value'"),
        (-8, long_text),
        (2**62, "x" * 50_000),
    ]
    unit, nan = [1.0, 0.0, 0.0], float("nan")
    vectors = [
        (1, unit, 0),
        (1, unit, 0),
        (2, [5.0, 0.1, -0.0], 0),
        (3, unit, 1),
        (4, unit, None),
        (5, unit, None),
    ]
    vectors += [
        (6, None, 0),
        (7, [0.0] * 3, 0),
        (8, [0.0] * 3, 0),
        (9, [], 0),
        (10, [1.0, None, 0.0], 0),
    ]
    vectors += [
        (11, [1.0, nan, 0.0], 0),
        (12, [float("inf"), 0.0, 0.0], 0),
        (13, [1.0, 0.0], 0),
        (14, [3e38, 1e36], 0),
    ]
    page = f"<p>{generate_text(40, 7)}</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    pages = [
        (3, "http://example.com/é x", page),
        (2, None, page),
        (2, None, page),
        (None, "a\r\nb: c", page),
    ]
    pages += [(4, "", None), (5, "u", ""), (6, "u", "é" * 50), (7, "u", "é" * 50)]
    pages += [(8, "u", "x" * 99), (9, "u", "x" * 99)]
    return {
        "documents": [
            (doc_id, text, None, doc_id and "made-up", text and len(text) or None)
            for doc_id, text in texts
        ],
        "labels": [
            (1, 1, 0),
            (1, 1, 0),
            (2, 1, None),
            (2, 0, 0),
            (3, 0, 0),
            (6, None, 0),
            (None, 1, 0),
            (99, 0, 0),
        ],
        "benchmark": [
            (10, benchmark_text),
            (10, benchmark_text),
            (9, benchmark_text),
            (2, "Two, words"),
            (None, generate_text(40, 5)),
            (3, None),
            (4, "?"),
        ],
        "embeddings": [*vectors, (None, unit, 1)],
        "pages": [*pages, (10, "u", long_text)],
    }


def write_corpus(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all corpus tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(to_struct_type(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]


def read_document_texts(data_dir: str) -> list[tuple[int | None, str | None]]:
    return read_rows(data_dir, "documents", "doc_id", "text")


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def find_connected_components(
    num_nodes: int, get_neighbours: Callable[[int], Iterable[int]]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``, including the node itself."""
    components: dict[int, set[int]] = {}
    for start in range(num_nodes):
        component, stack = set(), [start]
        while stack:
            if (current := stack.pop()) not in components:
                component.add(current)
                components[current] = component
                stack += get_neighbours(current)
    return [components[node] for node in range(num_nodes)]


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
