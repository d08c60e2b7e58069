"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has the columns ``a`` and ``b`` (long). Returns one row
    ``id, component`` for each id that occurs in a link. Every pass gives an
    id the smallest component among its neighbours and then follows that
    component's own one, so chains shorten by half or more; the passes end
    when no id changes. Each pass is written to the shared checkpoint folder,
    so a lost executor repeats one pass at most.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    state = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
    state = state.select("id", F.least("id", "m").alias("component")).checkpoint()
    while True:
        near = (
            both.join(state.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        step = state.join(near, "id").select("id", "component", F.least("component", "near").alias("reached"))
        roots = state.select(F.col("id").alias("reached"), F.col("component").alias("root"))
        after = step.join(roots, "reached").select(
            "id", F.least("reached", "root").alias("component"), (F.least("reached", "root") < F.col("component")).alias("moved")
        ).checkpoint()
        state = after.select("id", "component")
        if after.where("moved").isEmpty():
            return state
