"""Persist daily distinct-client sketches per domain, retained after the source rows are purged."""

from pyspark.sql import DataFrame

from cachetally.reports.estimates import daily_reach_sketches
from cachetally.scratch import cached
from cachetally.sources.warehouse import Table


def store_reach_sketches(df: DataFrame, sketch_table: Table) -> None:
    """Build daily reach sketches from log or summary rows and append them to `sketch_table`.

    Merging sketches deduplicates addresses, so late-arriving rows can be added to an existing day,
    and rerunning the job leaves the estimates unchanged.
    """
    with sketch_table.lease(), cached(daily_reach_sketches(df)) as sketches_df:
        sketch_table.ensure(sketches_df.schema, by_day=True).append(sketches_df)
