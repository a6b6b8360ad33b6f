"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.storage import written


def _followed(frame: DataFrame, name: str, parents: DataFrame) -> DataFrame:
    """Replace the ids in column ``name`` by their ``root``, where ``parents`` (node, root) has one."""
    steps = parents.select(F.col("node").alias("child"), F.col("root").alias("parent"))
    return frame.join(steps, frame[name] == steps["child"], "left").withColumn(
        name, F.coalesce("parent", name)).drop("child", "parent")


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Give every node of ``links`` (a, b) the ``root`` that its component shares.

    Each round joins every node to its smallest neighbour and contracts the links to those. With
    ids in random order, such as hashes, the rounds grow with the logarithm of the largest
    component. A node with very many links is only ever aggregated or joined, never gathered.

    ``known`` is the result for earlier links. The new links then only connect its components, so
    the rounds depend on what is new.
    """
    links = links.select("a", "b")
    if known is not None:
        links = _followed(_followed(links, "a", known), "b", known)
    links = written(links.where("a <> b").distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    first = True
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
            "node", F.least("node", "least").alias("root")), "parents")
        roots = parents if first else written(_followed(roots, "root", parents), "roots")
        links = written(_followed(_followed(links, "a", parents), "b", parents).where("a <> b").distinct(), "links")
        first = False
    if known is None:
        return roots
    if first:
        return known
    return written(_followed(known, "root", roots).union(roots.join(known, "node", "left_anti")), "roots")
