"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigtally.llm.work import stored


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Label every node of ``edges`` (src, dst) with the smallest node it reaches.

    Returns (node, component), one row per node; nodes may be numbers or text.
    Edges with a null end and loops are ignored.  Large-star and small-star
    steps alternate until every component is a star around its smallest node, a
    number of rounds that grows with the logarithm of the longest path.  Edges that
    are such stars already take no round.  The neighbours of a node are never held in
    memory together: minima are joined back, or found in rows that can go to disk."""
    src, dst = F.col("src"), F.col("dst")
    links = edges.where(src.isNotNull() & dst.isNotNull() & (src != dst))
    links = stored(_directed(links.select("src", "dst")), name)
    while not _all_stars(links):
        links = stored(_small_star(_large_star(links, name)), name)
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots.distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour and no larger one, or only larger ones."""
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("down")).union(links.select("dst", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
    return ends.where("down > 1 OR down > least").isEmpty()


def _large_star(links: DataFrame, name: str) -> DataFrame:
    """Tie the larger neighbours of every node to its smallest neighbour."""
    both = links.union(links.select("dst", "src"))
    least = stored(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low")), name)
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    low = F.min("dst").over(Window.partitionBy("src")).alias("low")
    links = links.where("src != dst").distinct().select("src", "dst", low)
    moved = F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst"))
    return links.select(moved.alias("src"), F.col("low").alias("dst")).distinct()
