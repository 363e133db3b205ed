"""Score allowed domains by label propagation from blocked ones over the client-domain graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.functions.status import is_blocked
from cachetally.operators.joins import (
    explode_salts,
    find_hot_keys,
    hash_salt,
    with_salt_counts,
)
from cachetally.schema import ADDRESS_COLUMN
from cachetally.scratch import cached, materialise
from cachetally.session import choose_partition_count

_DOMAIN_COLUMN = "request_url"

# Salt count column for each node type: the number of tasks that a node's edges are spread across.
_SALT_COLUMNS = {_DOMAIN_COLUMN: "domain_salts", ADDRESS_COLUMN: "address_salts"}


def blocklist_candidates(
    log: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each allowed domain with its `clients` count and a `score` from 0 to `damping`.

    A domain counts as blocked, with a fixed score of 1, if an access rule denied most of its
    requests. Each iteration sets every address's score to the mean score of its domains, then
    every allowed domain's score to `damping` times the mean score of its addresses.

    The edges are partitioned once for each direction, so an iteration shuffles only scores.
    """

    def score_domains(scored_edges: DataFrame) -> DataFrame:
        blocked = F.sum("votes_to_block") > 0
        return scored_edges.groupBy(_DOMAIN_COLUMN, _SALT_COLUMNS[_DOMAIN_COLUMN]).agg(
            blocked.alias("blocked"),
            F.count("*").alias("clients"),
            F.when(blocked, 1.0).otherwise(F.avg("score") * damping).alias("score"),
        )

    visits = materialise(_build_visit_edges(log))
    n_partitions = choose_partition_count(log.sparkSession, visits.count())
    edges = visits
    for node_column, salt_column in _SALT_COLUMNS.items():
        edges = with_salt_counts(
            edges, find_hot_keys(visits, [node_column])
        ).withColumnRenamed("salts", salt_column)

    domains = score_domains(edges.withColumn("score", F.lit(0.0)))
    with (
        cached(
            _repartition_with_salt(edges, _DOMAIN_COLUMN, n_partitions)
        ) as edges_by_domain,
        cached(
            _repartition_with_salt(edges, ADDRESS_COLUMN, n_partitions)
        ) as edges_by_address,
    ):
        for _ in range(iterations):
            addresses = (
                _join_node_scores(edges_by_domain, domains, _DOMAIN_COLUMN)
                .groupBy(ADDRESS_COLUMN, _SALT_COLUMNS[ADDRESS_COLUMN])
                .agg(F.avg("score").alias("score"))
            )
            domains = materialise(
                score_domains(
                    _join_node_scores(edges_by_address, addresses, ADDRESS_COLUMN)
                )
            )
    return domains.filter("NOT blocked").select(_DOMAIN_COLUMN, "clients", "score")


def _build_visit_edges(log: DataFrame) -> DataFrame:
    """Return one edge per address and domain, with its blocked minus non-blocked request count."""
    return (
        log.filter(f"{ADDRESS_COLUMN} IS NOT NULL AND {_DOMAIN_COLUMN} IS NOT NULL")
        .groupBy(ADDRESS_COLUMN, _DOMAIN_COLUMN)
        .agg(F.sum(F.when(is_blocked(), 1).otherwise(-1)).alias("votes_to_block"))
    )


def _repartition_with_salt(
    edges: DataFrame, node_column: str, n_partitions: int
) -> DataFrame:
    neighbour_column = (
        ADDRESS_COLUMN if node_column == _DOMAIN_COLUMN else _DOMAIN_COLUMN
    )
    salted = edges.withColumn(
        "salt", hash_salt(neighbour_column, _SALT_COLUMNS[node_column])
    )
    return salted.repartition(n_partitions, node_column, "salt")


def _join_node_scores(
    edges: DataFrame, scores: DataFrame, node_column: str
) -> DataFrame:
    """Add the `score` of each edge's `node_column` endpoint, using a salted join."""
    salted = scores.select(
        node_column, "score", explode_salts(_SALT_COLUMNS[node_column]).alias("salt")
    )
    return edges.join(salted.hint("shuffle_hash"), [node_column, "salt"])
