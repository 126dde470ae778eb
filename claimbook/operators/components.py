"""Connected components for graphs with high-degree nodes and long paths.

Edges point from a node to one with a smaller ID. Two steps alternate until every node points directly to
the smallest node in its component, which takes a polylogarithmic number of iterations (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Tasks also merge components locally within each
partition, which saves most iterations and reduces the edges of high-degree nodes before the shuffle.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.errors import ConvergenceError
from claimbook.operators.joins import join_skew_aware
from claimbook.scratch import stage

_LINK_SCHEMA = "node bigint, parent bigint"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node ID connected to it.

    ``edges`` must have two non-null integer columns. Each component's smallest node has no output row.
    """
    links = _merge_parents(edges.toDF("node", "parent"))
    seen_checksums = set()
    while (checksum := _unconverged_checksum(links)) is not None:
        if checksum in seen_checksums:
            raise ConvergenceError("merging components no longer changes any link")
        seen_checksums.add(checksum)
        links = _merge_parents(_compress_paths(links))
    return links.withColumnRenamed("parent", "component")


def _compress_paths(links: DataFrame) -> DataFrame:
    grandparents = links.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = join_skew_aware(links, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _merge_parents(links: DataFrame) -> DataFrame:
    """Connect all parents of each node. The map-side merge leaves a node at most one parent per partition."""
    locally_merged = links.mapInArrow(_merge_partition, _LINK_SCHEMA)
    return stage(
        locally_merged.repartition("node").mapInArrow(_merge_partition, _LINK_SCHEMA)
    )


def _unconverged_checksum(links: DataFrame) -> int | None:
    """Return a checksum of node degrees, or None if every non-root node has a single parent that is a root."""
    endpoints = links.select("node", F.lit(1).alias("n_parents")).union(
        links.select("parent", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("n_parents").alias("n_parents"), F.count("*").alias("n_links")
    )
    is_unconverged = F.bool_or((F.col("n_parents") > 0) & (F.col("n_links") > 1))
    return degrees.agg(
        F.when(is_unconverged, F.bit_xor(F.xxhash64(*degrees.columns)))
    ).first()[0]


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, linking each node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.hstack(edge_arrays).astype(np.int64), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[root] != nodes
    yield pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )
