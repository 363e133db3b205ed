"""Test near-duplicate removal when the table of duplicates is too large to broadcast."""

from functools import partial

from cachetally.llm import near_duplicates
from cachetally.operators.joins import look_up
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_edge_case_documents


def test_salted_join_keeps_one_row_per_cluster_and_shuffles_texts_once(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        near_duplicates, "look_up", partial(look_up, max_broadcast_bytes=-1)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = near_duplicates.drop_near_duplicates(
        create_edge_case_documents(session)
    )

    assert len(deduplicated_df.collect()) == 8
    deduplicated_df.explain()
    assert "ReusedExchange [row#" in capsys.readouterr().out
    expected_ids = [1, 3, 4, 5, 6, 6, None, -(2**63)]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
