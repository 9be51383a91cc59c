"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component): the smallest vertex that each vertex of an edge (a, b) reaches.

    Every round hangs all neighbours of a vertex on their smallest one, first
    the larger neighbours, then the smaller ones; a hub is only ever aggregated,
    its neighbours are never listed. Rounds grow with the logarithm of the
    longest path. Each round's edges are written to the shared folder.
    """
    spark = edges.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "components")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Edges point from the larger vertex a to the smaller vertex b.
    down = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    rows = stored(edges.where("a <> b").select(*down).distinct())
    before = state(rows)
    while before[0]:
        both = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = hung.distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        rows = stored(
            hung.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
            .select("col.*")
            .where("a <> b")
            .distinct()
        )
        after = state(rows)
        if after == before:
            break
        before = after
    return rows.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        rows.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    )
