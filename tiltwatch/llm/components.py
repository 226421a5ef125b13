"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiltwatch.llm.staging import Staging


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself.

    ``larger_only``: only neighbours above the node move (else only those below
    it, and the node itself). Minima are combined before the shuffle, and the
    join splits nodes with very many neighbours.
    """
    if larger_only:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = sides.join(least, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(stage: Staging, links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node, as a stored table (a, b): b is the least, b < a.

    ``links`` has bigint columns a and b with a > b. Alternates the large-star
    and small-star steps, which keep the links few and halve distances, until
    every node points straight at its least one. Nodes that are the least of
    their component, or have no links, have no row.

    The links are stored first, since every step reads them several times.
    """
    table, before = stage.write(links, "links"), None
    while True:
        step = _towards_least(_towards_least(table, larger_only=True), larger_only=False)
        seen = Observation()
        seen_step = step.observe(seen, F.count("*").alias("n"), F.sum(F.hash("a", "b")).alias("sum"))
        previous, table = table, stage.write(seen_step, "links")
        stage.discard(previous)
        if seen.get == before:
            return table
        before = seen.get
