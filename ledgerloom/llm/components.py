"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it can reach: (``node``, ``component``).

    ``links`` has two columns of node ids, in either direction, repeats allowed.  Every round takes
    the smallest label among the neighbours and then that label's own label, so the number of rounds
    grows with the logarithm of the longest path.  Only sums of labels reach the driver.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = stored(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    total = None
    while (now := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        of_others = labels.select(F.col("node").alias("other"), "component")
        lowered = (both.join(of_others, "other").select("node", "component").unionByName(labels)
                   .groupBy("node").agg(F.min("component").alias("component")))
        of_labels = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stored(lowered.join(of_labels, "component", "left")
                        .select("node", F.coalesce(F.least("component", "next"), "component").alias("component")), "labels")
    return labels
