"""Test that shards are sorted, have contiguous slots, and are as balanced as document sizes allow."""

from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cachetally.llm.sharding import RECORD_OVERHEAD, shard, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents


def _collect_in_shard_order(sharded_df) -> list:
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


def _create_variable_length_documents(spark, count=3000):
    return spark.range(count).selectExpr(
        "id AS doc_id", "repeat('é', int(id * id % 701)) AS text"
    )


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_zero_tolerance_splits_at_nearest_document_boundary(spark, shards):
    # Skewed sort keys: most fall in a tiny part of the key range, and a third are identical.
    sort_key = F.expr(
        "CASE doc_id % 3 WHEN 0 THEN 7 ELSE shiftleft(doc_id, int(doc_id % 50)) END"
    )
    docs_df = _create_variable_length_documents(spark).withColumn("by", sort_key)
    rows = _collect_in_shard_order(
        shard(docs_df, shards, order=F.col("by"), tolerance=0)
    )

    assert [row.by for row in rows] == sorted(row.by for row in docs_df.collect())
    offsets = [0, *accumulate(len(row.text.encode()) + RECORD_OVERHEAD for row in rows)]
    for boundary in range(1, shards):
        target, split_index = offsets[-1] * boundary / shards, sum(
            row.shard < boundary for row in rows
        )
        assert abs(offsets[split_index] - target) == min(
            abs(offset - target) for offset in offsets
        )


def test_sharding_shuffles_once_and_is_independent_of_input_partitioning(spark, capsys):
    docs_df = _create_variable_length_documents(spark, 500)
    sharded_df = shard(docs_df, 4)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(shard(docs_df.repartition(3), 4), sharded_df)


def test_heavily_duplicated_row_does_not_skew_shards(spark):
    docs_df = spark.range(900).selectExpr(
        "greatest(id, 600) AS doc_id", "'same' AS text"
    )
    assert set(
        Counter(
            row.shard for row in _collect_in_shard_order(shard(docs_df, 9))
        ).values()
    ) == {100}


def test_write_shards_preserves_document_order(spark, tmp_path):
    sharded_df = shard(_create_variable_length_documents(spark, 300), 2)
    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 2
    assert written_ids == [row.doc_id for row in _collect_in_shard_order(sharded_df)]


def test_assigns_shard_and_slot_to_every_edge_case_row(spark):
    docs_df = create_edge_case_documents(spark)
    sharded_df = shard(docs_df, 40, order=F.col("doc_id"))
    rows = _collect_in_shard_order(sharded_df)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(r[0] for r in EDGE_CASE_ROWS if r[0]),
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))


def test_empty_input_returns_no_rows(spark):
    assert shard(documents(spark, []), 3).select("shard", "slot").collect() == []
