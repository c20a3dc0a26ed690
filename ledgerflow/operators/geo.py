"""Geographic service clusters of branches.

Branches are binned into square cells of ``cell_degrees``. Every cell joins the cell with
most branches among itself and the eight cells around it, and cells that join the same one
form a cluster. A cluster therefore never reaches beyond three cells either way, however
densely a country is covered. Branches with missing coordinates (0 latitude or 0 longitude)
are left unclustered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.entities import written
from ledgerflow.session import work_dir

_OFFSET = 1 << 20  # keeps cell indexes non-negative before packing them into one long


def _cell_id(row: F.Column, column: F.Column) -> F.Column:
    return (row + _OFFSET) * F.lit(1 << 32) + (column + _OFFSET)


def branch_geo_clusters(register: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Cluster of every located register branch, with the cluster's size, deposits and centre.

    Output: institution_name, branch_number, latitude, longitude, cluster_id
    (the id of the cell that the cluster's cells join), cluster_branches,
    cluster_deposits2016, cluster_latitude, cluster_longitude (mean position).
    Of equally full cells, the one with the smallest id is joined.
    """
    row, column = (F.floor(F.col(c) / cell_degrees) for c in ("latitude", "longitude"))
    located = register.filter((F.col("latitude") != 0) & (F.col("longitude") != 0)).select(
        "institution_name", "branch_number", "latitude", "longitude", "deposits2016", _cell_id(row, column).alias("cell")
    )
    # written once: the cells, their offers and the result all read it
    located = written(located, work_dir(register.sparkSession, "located_branches"))
    cells = located.groupBy("cell").agg(
        F.count(F.lit(1)).alias("branches"),
        F.sum("deposits2016").alias("deposits"),
        F.sum("latitude").alias("latitudes"),
        F.sum("longitude").alias("longitudes"),
    )
    # every cell offers itself to the cells around it, so no cell gets more than nine offers
    steps = F.array(*[F.lit(down * (1 << 32) + right) for down in (-1, 0, 1) for right in (-1, 0, 1)])
    offers = cells.select("cell", "branches", F.explode(steps).alias("step"))
    offers = offers.select((F.col("cell") + F.col("step")).alias("to"), F.struct("branches", -F.col("cell")).alias("offer"), "cell")
    joined = offers.groupBy(F.col("to").alias("cell")).agg(F.max_by("cell", "offer").alias("cluster_id"))
    placed = cells.join(joined, "cell")
    clusters = placed.groupBy("cluster_id").agg(
        F.sum("branches").alias("cluster_branches"),
        F.sum("deposits").cast("bigint").alias("cluster_deposits2016"),
        (F.sum("latitudes") / F.sum("branches")).alias("cluster_latitude"),
        (F.sum("longitudes") / F.sum("branches")).alias("cluster_longitude"),
    )
    of_cell = placed.select("cell", "cluster_id").join(clusters, "cluster_id")
    return located.join(of_cell, "cell").select(
        "institution_name",
        "branch_number",
        "latitude",
        "longitude",
        "cluster_id",
        "cluster_branches",
        "cluster_deposits2016",
        "cluster_latitude",
        "cluster_longitude",
    )
