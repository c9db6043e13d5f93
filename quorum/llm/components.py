"""Connected components of links between many nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, root``.

    ``links`` has two columns of one type, a link per row. Large and small stars alternate: every
    node's neighbours are tied to the smallest of them, which halves the paths, until all links
    are stars. Each round is written to the shared folder. Smallest neighbours are combined before
    the shuffle and joined back, so no task holds the neighbours of a node. NULL ends and loops
    are ignored; nodes without a link to another are left out.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b))
    links = reliable_checkpoint(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        large = both.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
        links = reliable_checkpoint(small.select("link.*").where("high > low").distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
