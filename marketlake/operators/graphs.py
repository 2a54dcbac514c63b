"""Connected components over bipartite link tables, by iterative min-label propagation.

Components are found on the bipartite graph itself (category–product, email–wallet) rather
than on pairs of same-side nodes, so no step ever lists all pairs within a product or wallet:
the edge count stays the number of links. Each round sends every node's label across its links
and keeps the minimum; rounds repeat until no label changes. Every round's labels are
checkpointed to the shared folder, which bounds lineage and lets a lost executor's work be
recomputed from the last round instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import shared_dir


def propagate_min_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Run label propagation to a fixed point.

    ``edges`` holds (left, right) links; ``labels`` holds (node, label) for every node, with a null
    label for nodes that carry none of their own. Nodes on both sides share one id space.
    Returns (node, label) where label is the minimum initial label in the node's component.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    both = (edges.select(F.col("left").alias("src"), F.col("right").alias("dst"))
            .unionByName(edges.select(F.col("right").alias("src"), F.col("left").alias("dst")))
            .distinct().checkpoint())
    current = labels.select("node", "label").checkpoint()
    while True:
        sent = (both.join(current.where(F.col("label").isNotNull()),
                          both["src"] == current["node"])
                .select(F.col("dst").alias("node"), F.col("label")))
        merged = (current.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
                  .checkpoint())
        changed = (merged.alias("n").join(current.alias("o"), "node")
                   .where(F.col("o.label").isNull() & F.col("n.label").isNotNull()
                          | (F.col("n.label") < F.col("o.label")))
                   .limit(1).count())
        current = merged
        if changed == 0:
            return current


def category_clusters(categories: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Each category with the smallest category id of its component and the component's size."""
    cats = categories.select(F.col("id").alias("category_id"))
    links = product_categories.select("product_id", "category_id").join(cats, "category_id", "left_semi")
    def cat_node(c: str) -> F.Column:
        return F.concat(F.lit("c:"), F.lpad(F.col(c).cast("string"), 20, "0"))

    edges = links.select(cat_node("category_id").alias("left"),
                         F.concat(F.lit("p:"), F.col("product_id").cast("string")).alias("right"))
    labels = (cats.select(cat_node("category_id").alias("node"), F.col("category_id").alias("label"))
              .unionByName(links.select(F.concat(F.lit("p:"), F.col("product_id").cast("string")).alias("node"),
                                        F.lit(None).cast("bigint").alias("label")).distinct()))
    result = propagate_min_labels(edges, labels).where(F.col("node").startswith("c:"))
    with_id = result.select(F.substring("node", 3, 20).cast("bigint").alias("category_id"),
                            F.col("label").alias("component"))
    sizes = with_id.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return with_id.join(sizes, "component").select("category_id", "component", "size")


def shared_wallet_groups(orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Buyer emails connected through shared wallets, for components with two or more emails."""
    o = orders.select(F.lower("email").alias("email"), F.lower("contract").alias("_c"))
    e = escrows.select(F.lower("contract").alias("_c"), F.lower("customer").alias("wallet"))
    links = o.join(e, "_c").select("email", "wallet").where(F.col("wallet").isNotNull()).distinct()
    edges = links.select(F.concat(F.lit("e:"), "email").alias("left"),
                         F.concat(F.lit("w:"), "wallet").alias("right"))
    labels = (links.select(F.concat(F.lit("e:"), "email").alias("node"), F.col("email").alias("label"))
              .unionByName(links.select(F.concat(F.lit("w:"), "wallet").alias("node"),
                                        F.lit(None).cast("string").alias("label")))
              .distinct())
    result = propagate_min_labels(edges, labels)
    kind = F.substring("node", 1, 2)
    sizes = result.groupBy(F.col("label").alias("group")).agg(
        F.count(F.when(kind == "e:", 1)).alias("emails"), F.count(F.when(kind == "w:", 1)).alias("wallets"))
    emails = result.where(kind == "e:").select(F.substr("node", F.lit(3)).alias("email"),
                                               F.col("label").alias("group"))
    return (emails.join(sizes.where(F.col("emails") >= 2), "group")
            .select("email", "group", "emails", "wallets"))
