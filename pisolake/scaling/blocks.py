"""Partition-local breadth-first search over graph components contained in a single block.

Nodes are range-partitioned into blocks of bounded size. Adjacent nodes often have similar IDs, such
as the pages of one search, so most components fall into one block and are resolved in a single pass.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from pisolake.sources.scratch import write_scratch_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 100_000

# Each edge is listed under both endpoints, so a block contains every edge incident to its nodes.
_SOURCE, _LEAVING, _ARRIVING = range(3)
_ENDPOINT_COLUMNS = ("node", "other")
_RESULT_SCHEMA = "node string, other string, role int, depth int"


def search_blocks(
    sources: DataFrame,
    edges: DataFrame,
    block_rows: int = BLOCK_ROWS,
    apart: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run BFS within each block and return node depths, unresolved sources and unresolved edges.

    The first result holds the `depth` of each reachable `node` in block-local components. With
    `apart`, each `source` is searched separately, giving one row per source and node. Node IDs
    can be numbers, strings or structs of them.
    """
    half_edges = array(
        struct(
            col("src").alias("node"), col("dst").alias("other"), _role_column(_LEAVING)
        ),
        struct(
            col("dst").alias("node"), col("src").alias("other"), _role_column(_ARRIVING)
        ),
    )
    rows = edges.select(inline(half_edges)).union(
        sources.select("node", "node", _role_column(_SOURCE))
    )
    num_blocks = max(1, math.ceil(rows.count() / block_rows))
    node_type = rows.schema.toNullable()["node"].dataType
    # The RDD API streams rows to the worker; Arrow batches would hold a node ID per occurrence.
    result_rdd = (
        rows.distinct()
        .repartitionByRange(num_blocks, "node", "other")
        .sortWithinPartitions("node")
        .withColumns(
            {name: _serialize_node(name, node_type) for name in _ENDPOINT_COLUMNS}
        )
        .rdd.mapPartitionsWithIndex(
            partial(_search_block, blocks=num_blocks, apart=apart)
        )
    )
    serialized = rows.sparkSession.createDataFrame(
        result_rdd, _RESULT_SCHEMA, verifySchema=False
    )
    results = write_scratch_table(
        serialized.withColumns(
            {name: _deserialize_node(name, node_type) for name in _ENDPOINT_COLUMNS}
        )
    )
    resolved = results.filter(isnotnull("depth"))
    unresolved = results.filter(isnull("depth"))
    return (
        resolved.selectExpr(*["other AS source"] * apart, "node", "depth"),
        unresolved.filter(col("role") == _SOURCE).select("node"),
        unresolved.filter(col("role") == _LEAVING).selectExpr(
            "node AS src", "other AS dst"
        ),
    )


def _role_column(role: int) -> Column:
    return lit(role).alias("role")


def _serialize_node(col_name: str, node_type: DataType) -> Column:
    return to_json(array(col(col_name).cast(_replace_strings_with_binary(node_type))))


def _deserialize_node(col_name: str, node_type: DataType) -> Column:
    return from_json(col_name, ArrayType(_replace_strings_with_binary(node_type)))[
        0
    ].cast(node_type)


def _replace_strings_with_binary(data_type: DataType) -> DataType:
    """Replace string types with binary so that invalid UTF-8 round-trips unchanged."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _replace_strings_with_binary(field.dataType))
                for field in data_type
            ]
        )
    return BinaryType() if isinstance(data_type, StringType) else data_type


def _search_block(
    number: int, rows: Iterable[tuple], blocks: int, apart: bool
) -> Iterator[tuple]:
    nodes, other_nodes, roles = _read_block(rows)
    neighbours = defaultdict(list)
    successors = defaultdict(list)
    for node, other, role in zip(nodes, other_nodes, roles, strict=True):
        neighbours[other].append(node)
        if role == _LEAVING:
            successors[node].append(other)
    # Rows for the first and last nodes may span adjacent partitions.
    boundary_nodes = nodes[:1] * (number > 0) + nodes[-1:] * (number < blocks - 1)
    unresolved = _compute_depths(
        [*boundary_nodes, *(neighbours.keys() - nodes)], neighbours
    )

    sources = {node for node, role in zip(nodes, roles, strict=True) if role == _SOURCE}
    sources = sorted(sources - unresolved.keys())
    for source_group in [[source] for source in sources] if apart else [sources]:
        for node, depth in _compute_depths(source_group, successors).items():
            yield node, source_group[0], None, depth
    for node, other, role in zip(nodes, other_nodes, roles, strict=True):
        if node in unresolved:
            yield node, other, role, None


def _read_block(rows: Iterable[tuple]) -> tuple[list[str], list[str], list[int]]:
    """Read a block into column lists, interning node IDs so that each is stored only once."""
    interned = {}
    nodes = []
    other_nodes = []
    roles = []
    for node, other, role in rows:
        nodes.append(interned.setdefault(node, node))
        other_nodes.append(interned.setdefault(other, other))
        roles.append(role)
    return nodes, other_nodes, roles


def _compute_depths(
    sources: Iterable[str], successors: Mapping[str, list[str]]
) -> dict[str, int]:
    depths = dict.fromkeys(sources, 0)
    queue = list(depths)
    for node in queue:
        for successor in successors.get(node, ()):
            if successor not in depths:
                depths[successor] = depths[node] + 1
                queue.append(successor)
    return depths
