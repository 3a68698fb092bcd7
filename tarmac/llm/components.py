"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(id, component): for every id in the links (a, b), the smallest id that it reaches.

    Each round an id takes the smallest label among its neighbours, then the label of that label, so
    long chains halve. A round sends one row per link and one label per id; minima are taken before
    the shuffle, so an id with very many links is no burden to one task.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("least"))
        lowered = labels.join(near, "id").select("id", "component", F.least("component", "least").alias("least"))
        roots = labels.select(F.col("id").alias("least"), F.col("component").alias("root"))
        renewed = lowered.join(roots, "least").select("id", "component", F.least("least", "root").alias("renewed")).checkpoint()
        labels = renewed.select("id", F.col("renewed").alias("component"))
        if not renewed.where("renewed < component").limit(1).count():
            return labels
