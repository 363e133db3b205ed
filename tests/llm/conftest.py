"""Fixtures for the sf0.01 corpus, with and without edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(data_root, tmp_path_factory) -> str:
    """The corpus with edge-case rows added. Document ids stay unique, as the SQL queries expect."""
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + [
        "a b a b a\n\n \n \nx\r\nx\nx",
        "A-B, c!",
    ]
    benchmark_items = [
        (-1, None),
        (-2, "?"),
        (-3, "a b c"),
        (-3, generate_text(6)),
        (None, "é É"),
        (-10, "b"),
    ]
    edge_cases = {
        "documents": [{"doc_id": -i, "text": text} for i, text in enumerate(texts, 1)],
        "labels": [
            {"doc_id": -1, "quality": 0, "toxic": 0},
            {"doc_id": -2},
            {"doc_id": -99},
        ],
        "benchmark": [
            {"item_id": item_id, "text": text} for item_id, text in benchmark_items * 2
        ],
    }
    target_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, rows in edge_cases.items():
        source_table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)
