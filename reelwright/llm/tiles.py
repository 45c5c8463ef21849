"""Compare a large group's rows in tiles (block pairs), so that no task loads the whole group or emits row pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

TILE_KEY = ["low", "high"]


def deal_into_tiles(rows: DataFrame, key: str, is_guest: Column) -> DataFrame:
    """Hash each row into a ``block`` by its key, and replicate it to every tile that includes that block.

    Each row carries its group's block counts, ``guest_blocks`` (at least one) and ``own_blocks``. Rows
    matching ``is_guest`` are compared with every block. The other rows are already known to be in the
    same cluster, so they are compared only with the guest blocks.
    """
    key_hash = xxhash64(key)
    guest_blocks = col("guest_blocks")
    own_blocks = col("own_blocks")
    block = when(is_guest, pmod(key_hash, guest_blocks)).otherwise(
        guest_blocks + pmod(key_hash, own_blocks)
    )
    n_tiles = guest_blocks + when(is_guest, own_blocks).otherwise(0)
    return (
        rows.withColumn("block", block)
        .withColumn("facing", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .drop("facing", "guest_blocks", "own_blocks")
    )


def sides(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices of a tile's low and high blocks, which may be the same block."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in TILE_KEY
    ]


def min_component_ids(
    ids: pa.ChunkedArray, src: np.ndarray, dst: np.ndarray
) -> pa.ChunkedArray:
    """Return the minimum ID in each row's connected component, given edges between row indices ``src`` and ``dst``."""
    sort_order = pc.sort_indices(ids).to_numpy().astype(np.int64)
    ranks = np.argsort(sort_order)
    labels = np.arange(len(ids))
    nodes = ranks[np.concatenate([src, dst])]
    neighbors = ranks[np.concatenate([dst, src])]
    while (labels[nodes] != labels[neighbors]).any():
        np.minimum.at(labels, labels[nodes], labels[neighbors])
        labels = labels[labels]
    return ids.take(sort_order[labels[ranks]])
