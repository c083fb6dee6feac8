"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sinks.storage import freeze


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id that occurs in ``links``.

    Alternates two steps until nothing changes: every id sends its larger
    neighbours, then its smaller ones, to its smallest neighbour. The links
    shrink to one star per component in a few rounds, even for long chains.
    Smallest neighbours are partial aggregates and the joins carry one row per
    link, so an id with very many links is not gathered anywhere. Each round is
    written to the shared storage folder, which cuts the lineage. Links to a
    null or to itself are ignored; an empty table gives an empty result.
    """
    edges = freeze(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    ids = edges.select(F.col("u").alias("id")).union(edges.select("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        stars = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = freeze(stars.where("u != v").distinct(), "large-stars")
        # Here every link points from the larger to the smaller id.
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        moved = stars.join(least, "u").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                              F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = freeze(moved.where("u != v").distinct(), "small-stars")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    return ids.join(edges.select(F.col("u").alias("id"), F.col("v").alias("component")), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
