"""Conversations as a prefix tree: which openings they share, how often, and what sharing them saves.

A node is a distinct sequence of first turns.  All conversations that start with it are its members; the root has
no turns and every conversation as a member.

1. A conversation becomes a path: 20 bytes for each turn, its digest and the size of its text.  Conversations with
   equal paths become one row, whose ids are joined and digested in order, a block at a time.
2. The distinct paths are dealt in order, so each shard holds neighbouring branches.  A shard numbers its turns
   densely and packs its tree into a double array: the child of node ``s`` by turn ``t`` is ``BASE[s] + t``, where
   CHECK must say ``s``.
3. Paths walk through the arrays to find their nodes, which gives each node its counts.  Only nodes on a shard's
   first and last path can lie in other shards too.  Their counts are added up over all shards, less what two
   neighbours counted twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.llm.support import stored
from staylens.session import ship_package

#: Bytes of a turn in a path: 16 of its digest, 4 of its text's size.
STEP = 20
#: Turns packed into one double array, unless a single conversation has more.
SLICE = 1 << 20
#: Bits of the conversation ids that share a block when the ids of equal conversations are joined.
BLOCK_BITS = 12

_PATHS = "path binary, conv_id long, n_convs long, ends_sha256 string"
_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_bytes long, ends_sha256 string, first binary, last binary")


class DoubleArray:
    """A tree of sequences of dense ids, packed into BASE and CHECK.

    ``ids`` holds all sequences one after another, ``sizes`` their lengths.  They must be distinct and ordered so
    that those with a common beginning are neighbours.  Node 0 is the root.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes, self.firsts = ids, sizes, np.cumsum(sizes) - sizes
        self.base = np.zeros(1, np.int64)
        self.check = np.zeros(1, np.int64)
        self.low = 0  # no slot before this one is free
        state = np.zeros(len(sizes), np.int64)
        for active, ids in self._levels():
            parents = state[active]
            new = np.concatenate(([True], (np.diff(parents) != 0) | (np.diff(ids) != 0)))
            owners, children = parents[new], ids[new]
            begin = np.flatnonzero(np.concatenate(([True], np.diff(owners) != 0)))
            end = np.append(begin[1:], len(owners))
            for i, j in zip(begin[end - begin > 1], end[end - begin > 1], strict=True):
                self._place(owners[i], np.sort(children[i:j]))
            single = begin[end - begin == 1]
            slots = self._free(len(single))
            self.base[owners[single]] = slots - children[single]
            self.check[slots] = owners[single]
            state[active] = self.base[parents] + ids

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, the sequences that reach it and their ids there."""
        active, depth = np.flatnonzero(self.sizes > 0), 0
        while len(active):
            yield active, self.ids[self.firsts[active] + depth]
            depth += 1
            active = active[self.sizes[active] > depth]

    def _grow(self, size: int) -> None:
        more = max(size, 2 * len(self.check)) - len(self.check)
        if size > len(self.check):
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1)))

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        found = self.low + np.flatnonzero(self.check[self.low :] < 0)
        if len(found) < count:
            self._grow(len(self.check) + count)
            found = self.low + np.flatnonzero(self.check[self.low :] < 0)
        if len(found):
            self.low = int(found[0])
        return found[:count]

    def _place(self, owner: int, children: np.ndarray) -> None:
        """Give a node with several children the first base that has all their slots free."""
        offsets, begin, width = children - children[0], self.low, 16
        while True:
            self._grow(begin + width + int(offsets[-1]) + 1)
            slots = begin + np.flatnonzero(self.check[begin : begin + width] < 0)
            for part in range(0, len(slots), max(1, (1 << 18) // len(offsets))):
                tried = slots[part : part + max(1, (1 << 18) // len(offsets))]
                fits = (self.check[tried[:, None] + offsets] < 0).all(axis=1)
                if fits.any():
                    slot = tried[fits.argmax()]
                    self.base[owner] = slot - children[0]
                    self.check[slot + offsets] = owner
                    return
            begin, width = begin + width, 2 * width

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lead all sequences down the tree together; for each depth, those that reach it and their nodes."""
        state = np.zeros(len(self.sizes), np.int64)
        for active, ids in self._levels():
            nodes = self.base[state[active]] + ids
            if (self.check[nodes] != state[active]).any():
                raise KeyError("a sequence isn't in the tree")
            state[active] = nodes
            yield active, nodes


def _prefix_digests(path: bytes) -> list[bytes]:
    """A name for each node on a path, from the root on; equal in all shards."""
    running = hashlib.md5(usedforsecurity=False)
    names = [running.digest()]
    for k in range(0, len(path), STEP):
        running.update(path[k : k + STEP])
        names.append(running.copy().digest())
    return names


def _sizes(path: bytes) -> np.ndarray:
    """Bytes of the texts along a path."""
    return np.frombuffer(path, np.uint8).reshape(-1, STEP)[:, 16:].copy().view(">u4")[:, 0].astype(np.int64)


def _seam(last: bytes, first: bytes) -> dict[str, list]:
    """What two neighbouring shards both counted for the nodes that they share, as amounts to add."""
    steps = min(len(last), len(first)) // STEP
    a, b = (np.frombuffer(p, np.uint8)[: steps * STEP].reshape(-1, STEP) for p in (last, first))
    shared = int(np.append((a != b).any(axis=1), True).argmax())
    names = _prefix_digests(first[: shared * STEP])
    # Each shared node was taken as new by both, and the earlier shard's last path as one that nothing continues.
    sizes = np.append(0, _sizes(first[: shared * STEP]))
    return {"node": names, "parent": [None, *names[:-1]], "depth": list(range(shared + 1)),
            "n_children": [-1] * shared + [0], "n_leaves": [-int(len(last) == shared * STEP)] * (shared + 1),
            "saved_bytes": np.cumsum(sizes[::-1])[::-1].tolist()}


def _count(paths: list[bytes], ids: np.ndarray, members: np.ndarray, ends: list[str]) -> dict[str, list]:
    """The nodes of one shard with their counts."""
    sizes = np.array([len(p) // STEP for p in paths])
    joined = b"".join(paths)
    bytes_ = _sizes(joined)
    depth = np.arange(len(bytes_)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(depth, kind="stable")  # siblings get neighbouring ids, which pack well
    steps = np.frombuffer(joined, f"V{STEP}")[order]
    turns = np.empty(len(steps), np.int64)
    turns[order] = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(STEP), len(steps), [None, pa.py_buffer(steps.tobytes())]).dictionary_encode().indices.to_numpy()
    tree = DoubleArray(turns, sizes)

    n = len(tree.check)
    first, convs, children, leaves, saved = np.full(n, np.iinfo(np.int64).max), *np.zeros((4, n), np.int64)
    depths, ending = np.full(n, -1), np.full(n, -1)
    first[0], convs[0], depths[0] = ids.min(), members.sum(), 0
    ending[0] = 0 if not sizes[0] else -1
    levels, shared = [], {0: b""}
    edges = [(k, _prefix_digests(paths[k])) for k in (0, len(paths) - 1)]
    shared[0] = edges[0][1][0]
    for level, (active, nodes) in enumerate(tree.walk(), 1):
        begin = np.flatnonzero(np.concatenate(([True], np.diff(nodes) != 0)))
        own = nodes[begin]
        first[own] = np.minimum.reduceat(ids[active], begin)
        convs[own] = np.add.reduceat(members[active], begin)
        saved[own] = (convs[own] - 1) * bytes_[tree.firsts[active[begin]] + level - 1]
        depths[own] = level
        done = sizes[active] == level
        ending[nodes[done]] = active[done]
        levels.append(own)
        for k, names in edges:
            if level < len(names):
                shared[int(nodes[np.searchsorted(active, k)])] = names[level]
    for own in reversed(levels):
        leaves[own] += children[own] == 0
        above = tree.check[own]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[own])
        np.add.at(saved, above, saved[own])
    leaves[0] += children[0] == 0

    found = np.flatnonzero(depths >= 0)
    above = tree.check[found]
    names = [shared.get(k) for k in found.tolist()]
    above_names = [None if k == 0 else shared.get(up) for k, up in zip(found.tolist(), above.tolist(), strict=True)]
    return {"node": names, "parent": above_names, "depth": depths[found],
            "conv_id": first[found], "parent_conv_id": pa.array(first[above], mask=found == 0),
            "n_convs": convs[found], "n_children": children[found], "n_leaves": leaves[found],
            "saved_bytes": saved[found], "ends_sha256": [ends[k] if k >= 0 else None for k in ending[found].tolist()]}


def _batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema``; columns that are missing are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns.get(f.name), pa.Array) else pa.nulls(n, f.type) if c is None
         else pa.array(c, f.type) for f in schema], schema=schema)


def _join_ends(blocks: DataFrame) -> DataFrame:
    """One row for each distinct path, with the digest of its conversations' ids in order."""
    schema = to_arrow_schema(StructType.fromDDL(_PATHS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = digest = None
        least = count = 0
        for batch in batches:
            rows = []
            for own, joined, smallest, n in zip(*(batch.column(c).to_pylist() for c in (
                    "path", "joined", "conv_id", "n_convs")), strict=True):
                if own != path:
                    if digest:
                        rows.append((path, least, count, digest.hexdigest()))
                    path, digest, least, count = own, hashlib.sha256(joined.encode()), smallest, n
                else:
                    digest.update(b"," + joined.encode())
                    count += n
            if rows:
                yield _batch(dict(zip(schema.names, map(list, zip(*rows, strict=True)), strict=True)), schema)
        if digest:
            yield _batch(dict(zip(schema.names, ([path], [least], [count], [digest.hexdigest()]), strict=True)), schema)

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(run, _PATHS)


def _pack(paths: DataFrame) -> DataFrame:
    """Nodes of all shards, what neighbouring shards counted twice, and each task's first and last path."""
    schema = to_arrow_schema(StructType.fromDDL(_NODES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            found, ends = batch.column("path").to_pylist(), batch.column("ends_sha256").to_pylist()
            ids, members = (batch.column(c).to_numpy() for c in ("conv_id", "n_convs"))
            turns, i = np.cumsum([len(p) // STEP for p in found]), 0
            while i < len(found):
                j = max(i + 1, int(np.searchsorted(turns, (turns[i - 1] if i else 0) + SLICE, "right")))
                if last is None:
                    first = found[i]
                else:
                    yield _batch(_seam(last, found[i]), schema)
                last = found[j - 1]
                yield _batch(_count(found[i:j], ids[i:j], members[i:j], ends[i:j]), schema)
                i = j
        if last is not None:
            yield _batch({"first": [first], "last": [last]}, schema)

    return paths.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(run, _NODES)


def _between_tasks(pieces: DataFrame) -> DataFrame:
    """What the last shard of each task and the first of the next one counted twice; one row a task comes in."""
    schema = to_arrow_schema(StructType.fromDDL(_NODES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for last, first in zip(batch.column("before").to_pylist(), batch.column("first").to_pylist(), strict=True):
                yield _batch(_seam(last, first), schema)

    edges = pieces.where("first is not null").select(
        "first", F.lag("last").over(Window.orderBy("first")).alias("before"))
    return edges.where("before is not null").mapInArrow(run, _NODES)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the nodes of the prefix tree of ``turns`` (conv_id, turn, role, text), one row a node.

    A node is named by ``conv_id``, its smallest member, and ``depth``: it stands for the first ``depth`` turns of
    that conversation.  ``parent_conv_id`` names its parent (null for the root), ``n_convs`` counts its members,
    ``n_children`` its children and ``n_leaves`` the childless nodes of its subtree.  ``saved_bytes`` is what the
    subtree saves when each node's last text is kept once instead of once a member.  ``ends_sha256`` digests the
    ids of the conversations that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first; turns with equal numbers by a digest of their content.  A null role
    or text counts as empty; repeated rows are turns of their own.  ``conversations`` (conv_id) may name more
    conversations, which have no turns.  Rows without a conv_id are left out, other columns ignored; without
    conversations there are no nodes.  A conversation's path, 20 bytes a turn, must fit in a task.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    steps = F.sort_array(F.collect_list(F.struct("turn", step.alias("step"))))
    listed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", "role", "text")
    paths = (listed.groupBy("conv_id").agg(steps.alias("steps"))
             .select("conv_id", F.unhex(F.array_join(F.col("steps.step"), "")).alias("path")))
    if conversations is not None:
        bare = (conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
                .join(listed.select("conv_id").distinct(), "conv_id", "left_anti"))
        paths = paths.union(bare.select("conv_id", F.unhex(F.lit("")).alias("path")))

    # Thousands of equal conversations reach the ordered digest as a few long lists of ids.
    blocks = paths.groupBy("path", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("joined"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    pieces = stored(_pack(stored(_join_ends(blocks), "paths")), "nodes")

    total = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    shared = stored(
        pieces.where("node is not null").union(_between_tasks(pieces)).groupBy("node")
        .agg(F.first("parent", ignorenulls=True).alias("parent"), F.min("depth").alias("depth"),
             F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in total],
             F.max("ends_sha256").alias("ends_sha256")), "shared")
    columns = ["conv_id", "depth", "parent_conv_id", *total,
               F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")]
    own = pieces.where("node is null and first is null")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hanging = (own.where("parent is not null").select("parent", "conv_id", "depth", *total, "ends_sha256")
               .union(shared.select("parent", "conv_id", "depth", *total, "ends_sha256")).join(above, "parent", "left"))
    return own.where("parent is null").select(*columns).union(hanging.select(*columns))
