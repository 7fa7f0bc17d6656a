"""Connected components by iterative graph contraction, without collecting the edges onto a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.support.frames import IntermediateTables


def connected_components(edges: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Return (``node``, ``component``) for each endpoint of the edges (``a``, ``b``), labelling a component by one of its nodes.

    In each iteration, a node takes the label with the lowest hash among itself and its neighbours,
    and only edges between different labels are kept. The minimum uses partial aggregation and the
    joins are between materialised tables, which lets Spark handle skew from high-degree nodes.
    """
    components = None
    while True:
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        hashed_labels = [
            F.struct(F.xxhash64(endpoint).alias("draw"), F.col(endpoint).alias("name"))
            for endpoint in ("node", "neighbour")
        ]
        new_labels = tables.store(
            adjacency.groupBy("node").agg(
                F.min(F.least(*hashed_labels))["name"].alias("component")
            ),
            "names",
        )
        components = (
            new_labels
            if components is None
            else tables.store(rename(components, "component", new_labels), "components")
        )
        contracted_edges = rename(
            rename(edges, "a", new_labels), "b", new_labels
        ).filter("a != b")
        edges = tables.store(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct(),
            "links",
        )
        if edges.isEmpty():
            return components


def rename(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label. Unmatched nodes are left unchanged."""
    joined_df = df.join(
        components.select(
            F.col("node").alias(node_col), F.col("component").alias("_new")
        ),
        node_col,
        "left",
    )
    return joined_df.withColumn(node_col, F.coalesce("_new", node_col)).select(
        *df.columns
    )
