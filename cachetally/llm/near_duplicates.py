"""Group exact and near duplicates into classes, using weighted MinHash over TF-IDF shingles.

Identical texts are deduplicated by hash and count once, including in document frequencies. A class
is a connected component of the similarity graph, with each edge verified on the full vectors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.llm.families import CELL_SIZE, cluster_near_duplicates
from cachetally.llm.shingles import Similarity, shingle_vectors
from cachetally.llm.tasks import text_bytes
from cachetally.operators.joins import look_up, with_group_aggregates
from cachetally.scratch import materialise, stored


def duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its class) and `class_size`.

    Null and empty texts are duplicates of each other. Other texts without words only match exactly.
    Duplicate rows are all counted; `class_id` is null only if every id in the class is null.
    """
    keyed_docs = _with_text_key(docs)
    members = _materialise_members(keyed_docs)
    classes = _compute_classes(keyed_docs, members, similarity, cell_size)
    return look_up(
        members, classes, ["node"], spread_by="doc_id", how="left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the `duplicate_classes`."""
    keyed_docs = _with_text_key(docs)
    return _select_representatives(
        keyed_docs,
        _compute_classes(
            keyed_docs, _materialise_members(keyed_docs), similarity, CELL_SIZE
        ),
    ).select("row.*")


def _with_text_key(docs: DataFrame) -> DataFrame:
    text_hash = F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, 16)
    return docs.select(F.struct("*").alias("row"), "doc_id", text_hash.alias("node"))


def _materialise_members(keyed_docs: DataFrame) -> DataFrame:
    return materialise(
        keyed_docs.select(
            "doc_id", "node", F.length(text_bytes("row.text")).alias("size")
        )
    )


def _compute_classes(
    keyed_docs: DataFrame, members: DataFrame, similarity: Similarity, cell_size: int
) -> DataFrame:
    """Return `class_id`, `class_size` and `is_kept` for each text with exact or near duplicates."""
    text_stats = materialise(
        members.groupBy("node").agg(
            F.min("doc_id").alias("class_id"),
            F.count("*").alias("copies"),
            F.max("size").alias("size"),
        )
    )
    text_count, byte_count = text_stats.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    exact_duplicates = text_stats.filter("copies > 1").selectExpr(
        "node", "class_id", "true AS is_kept"
    )
    texts = keyed_docs.select("doc_id", "node", text_bytes("row.text"))
    distinct_texts = _select_representatives(texts, exact_duplicates).select(
        "node", "text"
    )
    vectors = stored(
        shingle_vectors(distinct_texts, similarity, text_count, byte_count)
    )

    components = cluster_near_duplicates(vectors, similarity, text_count, cell_size)
    node_components = components.selectExpr(
        "explode(array(node, component)) AS node", "component"
    ).distinct()
    duplicates = (
        text_stats.join(node_components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "node"))
    )
    aggregates = {
        "first": (F.min, F.struct(F.isnull("class_id"), "class_id", "node")),
        "class_size": (F.sum, F.col("copies")),
    }
    return with_group_aggregates(
        duplicates, aggregates, groups=["component"], spread_by=["node"]
    ).selectExpr("node", "first.class_id", "class_size", "first.node = node AS is_kept")


def _select_representatives(keyed_docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row per class in `classes`, plus all rows whose text is not in `classes`."""
    joined = look_up(keyed_docs, classes, ["node"], spread_by="doc_id", how="left")
    # Both branches filter on one expression, so they reuse the join's exchange. A bare comparison
    # of the ids would become a join key in one of them, and every text would be shuffled twice.
    is_representative = F.when(
        F.isnotnull("is_kept"), F.expr("is_kept AND doc_id <=> class_id")
    )
    representatives = joined.filter(is_representative).dropDuplicates(["node"])
    return joined.filter(is_representative.isNull()).unionByName(representatives)
