"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.operators.skew import join_lookup_with_counts, join_lookup
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.scratch import ScratchSpace


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints of each edge to their components, dropping self-loops and duplicate edges."""
    for endpoint in ("one", "other"):
        joined = join_lookup_with_counts(
            edges, mapping.withColumnRenamed("node", endpoint), endpoint, "degree"
        )
        edges = joined.withColumn(endpoint, F.col("component")).select("one", "other")
    ordered = edges.filter("one != other").select(
        F.least("one", "other"), F.greatest("one", "other")
    )
    return ordered.toDF("one", "other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(one, other)`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is merged into the neighbour
    with the lowest hash until no edges remain. Each iteration removes a constant fraction of the nodes
    regardless of topology, so even a long chain converges in a logarithmic number of progressively
    smaller iterations. Self-loops and edges with a null endpoint are ignored.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        mappings: list[DataFrame] = []
        edges = scratch.write(
            edges.filter("one != other").select("one", "other"), "edges"
        )
        labels = edges.toDF("node", "component").limit(0)
        while not edges.isEmpty():
            neighbours = edges.selectExpr(
                "stack(4, one, one, one, other, other, one, other, other) AS (node, near)"
            )
            representative = F.min_by(
                "near", F.xxhash64("near", F.lit(len(mappings)))
            ).alias("component")
            degree = F.count_if(F.col("node") != F.col("near")).alias("degree")
            mappings.append(
                scratch.write(
                    neighbours.groupBy("node").agg(representative, degree), "merges"
                )
            )
            edges = scratch.write(_contract_edges(edges, mappings[-1]), "edges")
        if mappings:
            labels = mappings.pop().drop("degree")
        for mapping in reversed(mappings):
            final_labels = scratch.write(labels.toDF("component", "final"), "labels")
            resolved = join_lookup(mapping, final_labels, "component", "left")
            labels = resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return checkpoint_to_shared_folder(labels, "components")
