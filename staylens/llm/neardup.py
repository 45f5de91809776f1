"""Near-duplicate groups of documents by HyperMinHash, confirmed on full shingle sets.

A document is its set of distinct word shingles.  Two documents are linked when their sets' intersection is
at least ``threshold`` of their union, and a group is everything that links reach.

1. Texts with equal sets become one class, so thousands of copies cost one row from here on.
2. Each class gets a HyperMinHash sketch: the smallest shingle hash in each of 128 buckets, kept as 6 bits of
   leading zeros and 10 bits of mantissa.  Every bucket orders the whole set by a hash of its own, so that
   short texts fill all buckets too.
3. Four registers make one 64-bit band.  In each band value, the smallest class id is the pivot, and the
   others join its canopy.  Any two classes that share a band value share a canopy, so no pairs are listed.
4. Each canopy is compared in blocks of bounded size, each with the pivot among them.  A class is measured against
   its whole block at once: first by the collision-corrected estimate from the sketches, then exactly on the sets.
   What a block links to the pivot is linked with that of all other blocks, so each text moves once.  Only the
   classes that stay apart from it are then compared with the other blocks.
5. Connected components of the confirmed links give the groups.

A pair at similarity 0.8 shares no band with a chance of 5e-8; more similar pairs are missed more rarely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.graph import connected_components
from staylens.llm.support import map_columns, stored, utf8
from staylens.llm.words import FOLDED, mix, shingles, word_hashes
from staylens.session import ship_package

BUCKETS = 128
BAND = 4
MANTISSA_BITS = 10
#: About the number of classes compared in one task, and the most bytes of their texts; larger canopies are split.
BLOCK = 1000
BLOCK_BYTES = 64 << 20
#: Rows of the bitmap that finds the texts to compare; it is broadcast and takes 2 MB at most.
FILTER_WORDS = 1 << 17

_salts = mix(np.arange(2 * BUCKETS, dtype=np.uint64), 77).astype(np.uint32).reshape(2, BUCKETS, 1)
_salts[0] |= 1


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set of 64-bit hashes."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BUCKETS, 2**32 - 1, np.uint32)
    for k in range(0, len(short), 512):
        np.minimum(least, (short[k : k + 512] * _salts[0] + _salts[1]).min(axis=1), out=least)
    # A float's exponent gives the leading zeros; its mantissa is what follows the leading one.
    bits = np.maximum(least, 1).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 31) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def estimate(registers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one sketch against many, corrected for chance agreement of compressed registers.

    Two different minima agree when their leading zeros and their mantissas do, at most once in
    3 * 2**MANTISSA_BITS buckets of equally filled sketches.
    """
    chance = 1 / (3 << MANTISSA_BITS)
    return np.clip(((others == registers).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def _links(texts: list[bytes], ids: np.ndarray, width: int, threshold: float) -> list[tuple[int, int]]:
    """Links that connect what is similar within a block: as few as a spanning forest needs.

    Every class outside the largest group is measured against all others, so no pair of groups that has a
    similar pair stays apart.
    """
    sets = [shingles(word_hashes(t, FOLDED), width) for t in texts]
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([sketch(s) for s in sets])
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(members.max() + 1, np.int32)
    group, done, found = np.arange(len(ids)), np.zeros(len(ids), bool), []
    while True:
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(~done & (group != largest)) if done.any() else np.zeros(1, int)
        if not len(left):
            return found
        x = left[0]
        done[x] = True
        # Five standard errors below the threshold: what lies under that isn't measured further.
        near = estimate(sketches[x], sketches) >= threshold - 5 * (threshold * (1 - threshold) / BUCKETS) ** 0.5
        near &= group != group[x]
        if not near.any():
            continue
        marked[members[bounds[x] : bounds[x + 1]]] = 1
        shared = np.add.reduceat(marked[members], bounds[:-1])
        marked[members[bounds[x] : bounds[x + 1]]] = 0
        similar = near & (shared >= np.ceil(threshold * (sizes + sizes[x] - shared) - 1e-9))
        for y in np.flatnonzero(similar):
            if group[y] != group[x]:
                found.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]


def _likely_in(rows: DataFrame, canopies: DataFrame) -> DataFrame:
    """Leave out most rows whose id is in no canopy, so that their texts aren't shuffled.

    The filter is a bitmap of id hashes with one row for 64 bits, so its size has a fixed bound.
    """
    place = "pmod(xxhash64({}), %d)" % (64 * FILTER_WORDS)
    bits = (canopies.select(F.expr(place.format("class_id")).alias("place"))
            .groupBy(F.expr("shiftright(place, 6)").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")))
    return (rows.withColumn("place", F.expr(place.format("doc_id"))).withColumn("word", F.expr("shiftright(place, 6)"))
            .join(F.broadcast(bits), "word")
            .where("shiftright(bits, cast(place % 64 as int)) & 1 = 1").select("doc_id", "text"))


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), one row for each row of ``docs``.

    ``component_id`` is the smallest id that links reach, ``kept`` marks the document that carries it.
    Null and blank texts have no shingles and link with nothing.  Rows without an id link with nothing,
    have no component and are kept.  Repeated rows get equal results.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def sketches(batch: pa.RecordBatch) -> dict:
        sizes, prints, bands, lengths = [], [], [], []
        for text in utf8(batch.column("text")):
            found = shingles(word_hashes(text, FOLDED), width)
            sizes.append(len(found))
            lengths.append(len(text))
            prints.append(xxhash.xxh3_128_digest(found) if len(found) else None)
            bands.append(sketch(found).view(np.int64) if len(found) else None)
        return {"doc_id": batch.column("doc_id"), "n_shingles": sizes, "print": prints, "bands": bands,
                "n_bytes": lengths}

    sketched = stored(map_columns(
        rows, sketches, "doc_id long, n_shingles long, print binary, bands array<long>, n_bytes long"), "sketches")
    classes = stored(sketched.where("print is not null and doc_id is not null").groupBy("print")
                     .agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"),
                          F.max("n_bytes").alias("n_bytes")), "classes")
    banded = classes.select("class_id", "n_bytes", F.posexplode("bands").alias("band", "value"))
    # A pivot has one value in each band, so its windows are short.  Its canopy is at least as large as the largest of
    # them and at most their sum, so no block has more than BLOCK_BYTES or four times BLOCK classes on average.
    bands = Window.partitionBy("pivot")
    parts = F.ceil(F.greatest(F.max("n").over(bands) / BLOCK, F.sum("n").over(bands) / (4 * BLOCK),
                              F.sum("bytes").over(bands) / BLOCK_BYTES))
    pivots = (banded.groupBy("band", "value")
              .agg(F.min("class_id").alias("pivot"), F.count("*").alias("n"), F.sum("n_bytes").alias("bytes"))
              .where("n > 1").select("band", "value", "pivot", parts.alias("parts")))
    canopies = stored(banded.join(pivots, ["band", "value"]).select("pivot", "class_id", "n_bytes", "parts").distinct(),
                      "canopies")

    size = F.greatest(F.count("*") / BLOCK, F.sum("n_bytes") / BLOCK_BYTES)

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    placed = canopies.withColumn("j", F.pmod(F.xxhash64("class_id"), "parts"))
    blocks = placed.where("class_id <> pivot").select("pivot", "class_id", "parts", F.lit(0).cast("long").alias("i"), "j").union(
        placed.where("class_id = pivot").select("pivot", "class_id", "parts", F.lit(0).cast("long"), numbers("parts")))

    def compare(block: pa.Table) -> pa.Table:
        """Links within a block, and for split canopies the classes (b null) that none of them leads to the pivot."""
        texts = dict(sorted(zip(block.column("class_id").to_pylist(), utf8(block.column("text").combine_chunks()),
                                strict=True)))  # ordered, so that a task that runs again finds the same links
        pivot, split = block.column("pivot")[0].as_py(), block.column("parts")[0].as_py() > 1
        present = [k for k, t in texts.items() if t.translate(FOLDED).strip(b" ")]
        pairs = (_links([texts[k] for k in present], np.array(present), width, threshold) if len(present) > 1 else [])
        if split:
            near = {k: {k} for k in present}
            for a, b in pairs:
                if near[a] is not near[b]:
                    near[a] |= near[b]
                    near |= dict.fromkeys(near[b], near[a])
            pairs += [(k, None) for k in present if k not in near.get(pivot, ())]
        return pa.table({"pivot": pa.array([pivot] * len(pairs), pa.int64()), "a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})

    def compared(blocks: DataFrame) -> DataFrame:
        texts = (_likely_in(rows, blocks).join(blocks, F.col("doc_id") == F.col("class_id"))
                 .select("pivot", "i", "j", "class_id", "parts", "text"))
        return stored(texts.groupBy("pivot", "i", "j").applyInArrow(compare, "pivot long, a long, b long"), "compared")

    ship_package(spark)
    edges = compared(blocks)
    apart = edges.where("b is null").select("pivot", F.col("a").alias("class_id"))
    if not apart.isEmpty():
        # Block i of those apart from the pivot meets every block j of the canopy.
        apart = apart.join(placed.select("pivot", "class_id", "n_bytes", "parts"), ["pivot", "class_id"])
        rounds = apart.groupBy("pivot").agg(F.ceil(size).alias("rounds"))
        one = F.lit(1).cast("long").alias("parts")  # nothing is left over after this
        mine = apart.join(rounds, "pivot").withColumn("i", F.pmod(F.xxhash64("class_id"), "rounds"))
        pairs = (mine.select("pivot", "class_id", one, "i", numbers("parts").alias("j"))
                 .union(placed.join(rounds, "pivot").select("pivot", "class_id", one, numbers("rounds").alias("i"), "j")))
        edges = edges.union(compared(pairs.distinct()))
    edges = edges.where("b is not null").select("a", "b")
    components = connected_components(edges)
    labels = classes.join(components, classes.class_id == components.id, "left").select(
        "print", F.coalesce("component", "class_id").alias("component_id"))
    return (sketched.join(labels, "print", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                               F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
