"""Groups of linked items: the smallest member of everything that links reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of every item in ``links`` (columns a and b): item and group, its smallest member.

    In each round every item points its neighbours, and itself, to the smallest item that it
    knows, first to larger neighbours and then to all. Rounds end when every item points to a
    member that points to itself, so chains take a number of rounds that grows with the
    logarithm of their length. A round's links are written and read back, which bounds the
    plan and survives lost executors. An item with very many links is spread over tasks,
    because its smallest neighbour is found by partial aggregation.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        path = work_dir(spark, "groups")
        edges.write.parquet(path)
        return spark.read.schema("a long, b long").parquet(path)

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        new = stored(small.where("a <> b").distinct())
        # done when the links are stars: nothing that is pointed to points elsewhere, and every item points once
        heads = new.select(F.col("b").alias("a")).distinct()
        several = new.groupBy("a").count().where("count > 1")
        edges = new
        if several.isEmpty() and new.join(heads, "a", "left_semi").isEmpty():
            break
    return edges.select(F.col("a").alias("item"), F.col("b").alias("group")).union(
        edges.select("b").distinct().select(F.col("b").alias("item"), F.col("b").alias("group"))
    )
