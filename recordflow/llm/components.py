"""Connected components of a link table, kept as tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of ``links`` (``a``, ``b``); the component is its smallest id.

    Each round gives every id the smallest component among its neighbours and
    then follows that component's own, so long chains halve.  Rounds are
    written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    state = both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(state, both["b"] == state["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = state.join(near, "id").select("id", F.col("component").alias("was"), F.least("component", "near").alias("via"))
        jump = state.select(F.col("id").alias("via"), F.col("component").alias("next"))
        moved = lower.join(jump, "via").select("id", "was", F.least("via", "next").alias("component")).checkpoint()
        state = moved.select("id", "component")
        if moved.where("component < was").isEmpty():
            return state
