"""Connected components of a graph given as links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import staged


def component_labels(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it can reach: node, component.

    ``links`` has the columns a and b. Links to itself and links with a null end
    say nothing. Each round hangs neighbours on the smallest node around, until
    every component is a star; nodes of very many links cost a partial minimum
    per task, and no component is ever gathered.
    """
    def hung(pairs: DataFrame, only_larger: bool) -> DataFrame:
        """Neighbours of each node u, linked to the smallest node among u and them."""
        least = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
        joined = pairs.join(least, "u")
        if only_larger:
            out = joined.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
        else:
            out = joined.select(F.col("v").alias("a"), F.col("low").alias("b")).union(
                least.select(F.col("u").alias("a"), F.col("low").alias("b")))
        return out.where("a != b").distinct()

    state = None
    stars = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "stars")
    while True:
        both = stars.select(F.col("a").alias("u"), F.col("b").alias("v")).union(stars.select(F.col("b"), F.col("a")))
        large = hung(both, only_larger=True)
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        stars = staged(hung(down, only_larger=False), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        state = now
