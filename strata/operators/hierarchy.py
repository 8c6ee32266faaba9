"""Flattening a ragged level hierarchy into nodes with parents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def flatten_hierarchy(df: DataFrame, level_cols: Sequence[str], sep: str = "|",
                      labels: dict[str, str] | None = None, tree: str | None = None) -> DataFrame:
    """Nodes (node_id, level, name, parent_id, path) of a hierarchy whose levels
    are columns of ``df`` from the top down.  A null level is skipped, so the
    parent of a node is its nearest non-null ancestor.  path joins the non-null
    names from the top to the node; node_id = MD5(level|path).  One row per
    node; the nodes are deduplicated with a partial aggregate.

    ``labels`` names the columns that give a level's nodes their names (the
    lowest where they differ).  ``tree`` goes in front of the hashed text, so
    that nodes of several trees fit in one table."""
    labels = labels or {}
    root = [F.lit(tree)] if tree else []
    items = F.array(*[F.struct(F.lit(i + 1).alias("level"), F.col(c).cast("string").alias("value"),
                               F.col(labels.get(c, c)).cast("string").alias("name"))
                      for i, c in enumerate(level_cols)])
    present = F.filter(items, lambda x: x["value"].isNotNull())

    def names_upto(n):
        return F.array_join(F.transform(F.slice(present, 1, n), lambda y: y["value"]), sep)

    nodes = F.transform(present, lambda x, i: F.struct(
        x["level"].alias("level"), x["name"].alias("name"), names_upto(i + 1).alias("path"),
        F.when(i > 0, F.element_at(present, i)["level"]).alias("parent_level"),
        F.when(i > 0, names_upto(i)).alias("parent_path")))
    flat = df.select(F.explode(nodes).alias("n")).select("n.*")
    keyed = flat.select(
        F.md5(F.concat_ws(sep, *root, F.col("level").cast("string"), "path")).alias("node_id"), "level", "name",
        F.when(F.col("parent_path").isNotNull(), F.md5(F.concat_ws(
            sep, *root, F.col("parent_level").cast("string"), "parent_path"))).alias("parent_id"),
        "path")
    return (keyed.groupBy("node_id", "level", "path")
                 .agg(F.min("name").alias("name"), F.min("parent_id").alias("parent_id"))
                 .select("node_id", F.col("level").cast("int").alias("level"), "name", "parent_id", "path"))
