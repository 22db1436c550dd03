"""Connected components of a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import checkpoint_dir


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every end of ``links`` (a, b): the smallest node that it reaches.

    In each step every node takes the smallest root among its neighbours, and
    then that root's own root, so even long chains need few steps. Each step is
    written to the checkpoint folder: its plan stays small, its size is known to
    the next one, and a lost executor costs one step.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/components-{uuid.uuid4().hex}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = kept(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")), "0")
    step, moving = 0, True
    while moving:
        step += 1
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
                .join(roots, "node").select("node", "root", F.least("near", "root").alias("best")))
        after = kept(near.join(roots.select(F.col("node").alias("best"), F.col("root").alias("further")), "best").select(
            "node", F.col("further").alias("root"), (F.col("further") < F.col("root")).alias("moved")), str(step))
        roots, moving = after.select("node", "root"), not after.where("moved").isEmpty()
    return roots
