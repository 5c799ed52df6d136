"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import shared_dir
from encore.sources.tables import write_table


def smallest_connected(links: DataFrame) -> DataFrame:
    """``node, smallest``: the smallest node that each linked node is connected with.

    ``links`` has two columns of the same type. Each step ties every node's larger neighbours,
    and then its smaller ones, to the smallest it knows, until only stars around the smallest
    nodes are left; their number grows with the logarithm of the longest path. Smallest nodes are
    joined as one row each, so that adaptive execution can split a node with very many links.
    Every step is stored under the shared folder. A smallest node itself has no row.
    """
    spark = links.sparkSession
    folder = f"{shared_dir(spark)}/components-{uuid.uuid4().hex}"
    one, other = links.columns
    links = links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias(
        "smallest")).where("node <> smallest").distinct()
    # Equal sets of distinct links have equal counts and hashes, in whatever order.
    state = lambda table: table.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "smallest")), F.sum(
        F.xxhash64("smallest", "node").cast("decimal(38,0)"))).first()
    links = write_table(links, f"{folder}/0")
    before, after, step = None, state(links), 0
    while before != after:
        step += 1
        both = links.union(links.select("smallest", "node")).toDF("node", "near")
        known = both.groupBy("node").agg(F.min("near").alias("least"))
        larger = both.join(known, "node").where("near > node").select(
            F.col("near").alias("node"), F.least("node", "least").alias("near")).distinct()
        known = larger.groupBy("node").agg(F.min("near").alias("least"))
        smaller = larger.join(known, "node").where("near > least").select("near", "least")
        links = write_table(known.union(smaller).toDF("node", "smallest").distinct(),
                            f"{folder}/{step}")
        before, after = after, state(links)
    return links
