"""Connected components of a links table, without gathering it anywhere.

Each round applies the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014): every node hands its
larger, then its smaller neighbours to its smallest one.  The result is a set
of stars whose centres are the smallest ids.  Rounds grow with the logarithm of
the longest chain; each is written to the shared work folder, so a lost
executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mkopo.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centres = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    joined = edges.join(centres, "a")
    if larger:
        linked = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select("b", "m").union(joined.select("a", "m")).toDF("a", "b")
    return linked.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: (node, component).

    ``links`` has two integer columns, one row per link, in any direction;
    repeated links, self links and links with a null do no harm.  Nodes without
    a link to another node are absent from the result.
    """
    edges = materialize(links.toDF("a", "b").filter("a != b").distinct(), "links")
    while True:
        stars = materialize(_star(_star(edges, True), False), "links")
        # done when every node has one edge and no centre hangs on another
        centres = stars.select(F.col("b").alias("a")).distinct()
        split = stars.groupBy("a").count().filter("count > 1").select("a").limit(1)
        if stars.join(centres, "a", "left_semi").select("a").limit(1).union(split).isEmpty():
            return stars.toDF("node", "component")
        edges = stars
