"""Connected components of the courier-customer alert graph.

Components are found with the large-star / small-star edge contraction of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a pair of group-by + join steps over the edge list, the number
of rounds grows with the logarithm of the component size, and the edge list
is checkpointed every round so lineage stays short.  No step gathers a
component's nodes in one place, and the edges of a hub are dealt over several
tasks.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators.checkpoints import checkpointed
from claimscope.operators.skew import join_spread


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u < v), without self-loops or repeats."""
    return (edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where("u != v").distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
                    .alias("e")).select("e.u", "e.v")


def _large_star(e: DataFrame) -> DataFrame:
    adj = _both_ways(e)
    low = adj.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    # v > u >= m, so no self-loop appears; repeats are removed by the small star.
    return join_spread(adj.where("v > u"), low, ["u"], ["v"], copy_all=True).select(F.col("m").alias("u"), "v")


def _small_star(e: DataFrame) -> DataFrame:
    # Orient each edge from its larger end: v's smaller neighbours.
    low = e.groupBy("v").agg(F.min("u").alias("m"))
    moved = join_spread(e, low, ["v"], ["u"], copy_all=True).select("u", F.col("m").alias("v"))
    return _normalize(moved.unionByName(low.select(F.col("v").alias("u"), F.col("m").alias("v"))))


def _settled(e: DataFrame) -> bool:
    """True when every component is a star around its lowest node.

    Then each node has either no lower neighbour, or exactly one and no higher one.
    """
    ends = _both_ways(e).groupBy("u").agg(F.count_if(F.col("v") < F.col("u")).alias("lower"),
                                          F.count_if(F.col("v") > F.col("u")).alias("higher"))
    return ends.agg(F.count_if((F.col("lower") > 1) | ((F.col("lower") == 1) & (F.col("higher") > 0)))).first()[0] == 0


def label_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """`node` and `component`, the lowest node of its component, for all nodes with a neighbour.

    Nodes are whole numbers.  Rounds go on until every component is a star.
    """
    e = _normalize(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).transform(checkpointed)
    while not _settled(e):
        e = _small_star(_large_star(e)).transform(checkpointed)
    return _both_ways(e).groupBy(F.col("u").alias("node")).agg(F.least(F.col("node"), F.min("v")).alias("component"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the lowest node of its component and the size.

    Input: an edge list of string node labels.  Output: node, component, size.
    Labels are numbered once, in their order, and the rounds work on the numbers.
    """
    edges = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct().transform(checkpointed)
    labels = (edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
              .repartitionByRange("node").sortWithinPartitions("node")
              .withColumn("id", F.monotonically_increasing_id()).transform(checkpointed))
    numbered = join_spread(edges, labels.select(F.col("node").alias("src"), F.col("id").alias("u")), ["src"], ["dst"], copy_all=True)
    numbered = join_spread(numbered, labels.select(F.col("node").alias("dst"), F.col("id").alias("v")), ["dst"], ["src"], copy_all=True)
    found = label_components(numbered, "u", "v").withColumnRenamed("node", "id")
    labelled = labels.join(found, "id", "left").select("node", F.coalesce("component", "id").alias("id")).transform(checkpointed)
    sizes = labelled.groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    named = sizes.join(labels.withColumnRenamed("node", "component"), "id")
    return join_spread(labelled, named, ["id"], ["node"], copy_all=True).select("node", "component", "size")


def alert_components(alerts: DataFrame) -> DataFrame:
    """Components of the graph linking 'M:'+courier to 'C:'+customer per alert."""
    edges = alerts.select(F.concat(F.lit("M:"), "courier").alias("src"),
                          F.concat(F.lit("C:"), "customer").alias("dst"))
    return connected_components(edges)


def _components_sql() -> str:
    from claimscope.operators.audit import _RULES_CTE
    from claimscope.sources.feeds import with_claims
    return with_claims(_RULES_CTE + """,
e AS (SELECT 'M:' || courier AS src, 'C:' || customer AS dst FROM alerts),
adj AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e)
SELECT node, comp AS component, count(*) OVER (PARTITION BY comp) AS size FROM (
  WITH RECURSIVE cc(node, comp) USING KEY (node) AS (
    SELECT a, min(least(a, b)) FROM adj GROUP BY a
    UNION
    SELECT adj.a, min(cc.comp) FROM cc JOIN adj ON adj.b = cc.node
    GROUP BY adj.a HAVING min(cc.comp) < (SELECT c2.comp FROM recurring.cc c2 WHERE c2.node = adj.a))
  SELECT * FROM cc)""")


# DuckDB statement of fraud_ring_components (keyed recursion propagating the lowest label).
FRAUD_RING_COMPONENTS_SQL = _components_sql()
