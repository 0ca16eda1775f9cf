"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``edges`` (two columns of ids); the root is the component's smallest id.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Components shrink to stars in a logarithmic number of steps, no step holds
    a component in one task, and each step's edges are written out.
    """
    a, b = edges.columns
    spark = edges.sparkSession
    links = stored(spark, edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.union(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least("id", F.min("root")).alias("least"))
        larger = both.join(least, "id").where("root > id").select(F.col("root").alias("id"),
                                                                  F.col("least").alias("root")).distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").select(F.explode(F.array(
            F.struct("id", F.col("least").alias("root")),
            F.struct(F.col("root").alias("id"), F.col("least").alias("root")))).alias("link")).select("link.*")
        links = stored(spark, smaller.where("id != root").distinct(), "links")
