"""Hamming-distance similarity join for 64-bit codes, using a hierarchical Gray-order index.

Codes that are adjacent in Gray order share many bits. Each index node covers a contiguous range of
codes and stores their common bits as a mask and a pattern. A search accumulates differing bits as
it descends and prunes a subtree once they exceed the threshold (Tang et al., "Efficient
processing of Hamming-distance-based similarity-search queries over MapReduce", 2015).

For any matching pair, at least one 32-bit half contains at most half of the differing bits. Two
indexes are therefore built, one prefixed by each half, and each allows only half the threshold in
its prefix. No match is missed, and the number of candidates per block grows with the logarithm of
the input size rather than with its cube.

Levels above the blocks are traversed with Spark joins; levels within a block are task-local arrays.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    expr,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)

from touchline.llm.batches import chunk_slices
from touchline.llm.groups import UnionFind
from touchline.llm.numbering import number_rows
from touchline.session import get_parallelism
from touchline.sources.scratch import materialize

CODES_PER_BLOCK = 8192

_UPPER_FAN_OUT = 16
_FAN_OUT = 4
_VISIT_BATCH_SIZE = 2**15


class BlockIndex:
    """Tree index over one block's codes. Each node's mask excludes bits its ancestors cover."""

    def __init__(self, codes: np.ndarray):
        self._masks = [~np.zeros_like(codes)]
        self._patterns = [codes]
        set_in_all = set_in_any = codes
        while len(set_in_all) > 1:
            children = np.arange(len(set_in_all))
            set_in_all = np.bitwise_and.reduceat(set_in_all, children[::_FAN_OUT])
            set_in_any = np.bitwise_or.reduceat(set_in_any, children[::_FAN_OUT])
            shared_mask = ~(set_in_all ^ set_in_any)
            self._masks[-1] &= ~shared_mask[children // _FAN_OUT]
            self._masks.append(shared_mask)
            self._patterns.append(set_in_all)

    def matches(
        self, probes: np.ndarray, distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe indices, code indices) for pairs within ``distance``."""
        indices = np.arange(len(probes))
        stack = [
            (
                len(self._masks) - 1,
                indices,
                np.zeros_like(indices),
                np.zeros_like(probes),
            )
        ]
        while stack:
            level, probe_idx, node_idx, diff_bits = stack.pop()
            mask = self._masks[level][node_idx]
            pattern = self._patterns[level][node_idx]
            diff_bits = diff_bits | ((probes[probe_idx] ^ pattern) & mask)
            match_idx = np.flatnonzero(
                (np.bitwise_count(diff_bits) <= distance)
                & (np.bitwise_count(diff_bits >> 32) <= distance // 2)
            )
            if level == 0:
                yield probe_idx[match_idx], node_idx[match_idx]
                continue
            children = (
                node_idx[match_idx, None] * _FAN_OUT + np.arange(_FAN_OUT)
            ).ravel()
            in_bounds = children < len(self._masks[level - 1])
            children, parents = (
                children[in_bounds],
                match_idx.repeat(_FAN_OUT)[in_bounds],
            )
            stack.extend(
                (
                    level - 1,
                    probe_idx[parents[chunk]],
                    children[chunk],
                    diff_bits[parents[chunk]],
                )
                for chunk in chunk_slices(len(children), _VISIT_BATCH_SIZE)
            )


def hamming_links(
    codes: DataFrame, distance: int, block_codes: int = CODES_PER_BLOCK
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all matching code pairs.

    Two values of ``code`` match if they differ in at most ``distance`` bits. Codes are deduplicated
    before indexing, and blocks have a fixed size regardless of data skew.
    """
    views = posexplode(array("code", _swap_halves(col("code")))).alias("view", "code")
    ranked = materialize(codes.select("code").distinct()).select(views)
    ranked = ranked.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        ranked = ranked.withColumn("rank", prefix_xor)
    numbered, num_rows = number_rows(ranked, ["view", "rank"])

    block_id = expr(f"(number - view * {num_rows // 2}L) div {block_codes:d}")
    blocks = materialize(
        numbered.groupBy("view", block_id.alias("node")).agg(
            bit_and("code").alias("set_in_all"),
            bit_or("code").alias("set_in_any"),
            sort_array(collect_list(struct("rank", "code")))["code"].alias("codes"),
        )
    )
    pairs = candidate_block_pairs(
        blocks, math.ceil(num_rows / 2 / block_codes), distance
    )
    pairs = pairs.repartition(get_parallelism(codes.sparkSession))
    for side in ("a", "b"):
        side_codes = blocks.select("view", "node", "codes").toDF(
            "view", side, f"codes_{side}"
        )
        pairs = pairs.join(side_codes, ["view", side])

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, *sides in zip(batch["view"], batch["codes_a"], batch["codes_b"]):
                probes, candidates = (
                    side.values.to_numpy().view(np.uint64) for side in sides
                )
                yield _spanning_links(
                    probes, candidates, distance, swapped=view.as_py() == 1
                )

    return pairs.mapInArrow(link_batches, "a long, b long")


def candidate_block_pairs(
    blocks: DataFrame, num_blocks: int, distance: int
) -> DataFrame:
    """Return the block pairs (``view``, ``a``, ``b``) that remain after top-down pruning."""
    widths = [1]
    while widths[-1] * _UPPER_FAN_OUT < num_blocks:
        widths.append(widths[-1] * _UPPER_FAN_OUT)

    diff_bits = expr("(pattern_a ^ pattern_b) & mask_a & mask_b")
    within_distance = (bit_count(diff_bits) <= distance) & (
        bit_count(shiftrightunsigned(diff_bits, 32)) <= distance // 2
    )
    pairs = (
        blocks.filter(col("node") == 0)
        .select("view", "node", "node")
        .toDF("view", "a", "b")
    )
    for width in reversed(widths):
        set_in_all = bit_and("set_in_all")
        set_in_any = bit_or("set_in_any")
        level = (
            blocks.groupBy("view", expr(f"node div {width}").alias("child"))
            .agg(bitwise_not(set_in_all.bitwiseXOR(set_in_any)), set_in_all)
            .withColumn("parent", expr(f"child div {_UPPER_FAN_OUT}"))
        )
        for side in ("a", "b"):
            children = level.toDF(
                "view", f"child_{side}", f"mask_{side}", f"pattern_{side}", side
            )
            pairs = pairs.join(children, ["view", side])
        pairs = pairs.filter((col("child_a") <= col("child_b")) & within_distance)
        pairs = pairs.select("view", "child_a", "child_b").toDF("view", "a", "b")
    return pairs


def _spanning_links(
    probes: np.ndarray, candidates: np.ndarray, distance: int, swapped: bool
) -> pa.RecordBatch:
    codes = np.concatenate([probes, candidates])
    codes = ((codes << 32) | (codes >> 32) if swapped else codes).view(np.int64)
    union_find = UnionFind(codes)
    for probe_idx, candidate_idx in BlockIndex(candidates).matches(probes, distance):
        union_find.join(probe_idx, candidate_idx + len(probes))
    roots = union_find.roots()
    return pa.record_batch({"a": codes[codes != roots], "b": roots[codes != roots]})


def _swap_halves(code: Column) -> Column:
    return shiftleft(code, 32).bitwiseOR(shiftrightunsigned(code, 32))
