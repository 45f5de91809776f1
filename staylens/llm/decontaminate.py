"""Find benchmark passages in a corpus with a stored positional inverted index.

``build_index`` turns the corpus into segments: each holds the postings (term, positions) of about a million
words of consecutive documents and is written as one row, so the index can be searched again for another
benchmark without reading the texts.  ``find_passages`` takes the distinct windows of all benchmark items as its
query set, in blocks of bounded size; a window that thousands of items share is searched once, and these items are
looked up once for all documents that hold it.  In each segment it starts from the postings of a window's rarest term, shifts
them by the term's offset and intersects them with the other terms' postings, from rare to common.  With a slop
of 0 that finds exact phrases; with a larger one each term may stand that many words from its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import stored, utf8
from staylens.llm.words import ALPHANUMERIC, mix, word_hashes
from staylens.session import ship_package

SEGMENT_WORDS = 1_000_000
#: Words of benchmark text that are sent to the executors at a time.
BLOCK_WORDS = 500_000
#: Places checked at once for the rest of a window.
CANDIDATES = 1 << 22
#: Unused positions between documents, so that no match crosses from one into the next.
GAP = 64

_SEGMENT = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
                      ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())])
_SEGMENT_DDL = ("segment long, doc_ids array<long>, n_words array<long>, terms binary, counts binary, "
                "positions binary")
_HIT_DDL = "segment long, doc long, holders long, near boolean, first int, last int"


def _segment(number: int, doc_ids: list, words: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(sizes + GAP) - sizes
    stream = np.concatenate(words)
    places = (np.arange(len(stream)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)).astype(np.uint32)
    order = np.argsort(stream, kind="stable")
    terms, counts = np.unique(stream[order], return_counts=True)
    return pa.RecordBatch.from_pydict(
        {"segment": [number], "doc_ids": [doc_ids], "n_words": [sizes.tolist()], "terms": [terms.tobytes()],
         "counts": [counts.astype(np.uint32).tobytes()], "positions": [places[order].tobytes()]}, schema=_SEGMENT)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the positional index of all whole texts and return its segments.

    Null texts have no words; null and repeated ids are kept as they are, one entry for each row.
    """
    ship_package(docs.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, ids, words, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                ids.append(doc_id)
                words.append(word_hashes(text, ALPHANUMERIC))
                held += len(words[-1]) + GAP
                if held >= SEGMENT_WORDS:
                    yield _segment(number, ids, words)
                    number, ids, words, held = number + 1, [], [], 0
        if ids:
            yield _segment(number, ids, words)

    return stored(docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(segments, _SEGMENT_DDL),
                  "positional-index")


def _item_windows(items: list[tuple[str | None, np.ndarray]], length: int) -> tuple[np.ndarray, ...]:
    """The distinct windows of all items: word hashes (padded), sizes, and the number of their set of holders.

    The last two results list the sets: their numbers and, beside each, the position of an item that belongs to it.
    """
    rows, sizes, owners = [np.empty((0, length), np.uint64)], [], []
    for k, (_, words) in enumerate(items):
        size = min(length, len(words))
        if size:
            found = np.lib.stride_tricks.sliding_window_view(words, size)
            rows.append(np.pad(found, ((0, 0), (0, length - size))))
            sizes.append(np.full(len(found), size))
            owners.append(np.full(len(found), k))
    phrases = np.concatenate(rows)
    sizes, owners = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (sizes, owners))
    key = sizes.astype(np.uint64)
    for column in phrases.T:
        key = mix(key + column)
    _, example, window = np.unique(key, return_index=True, return_inverse=True)
    pairs = np.unique(np.stack((window, owners)), axis=1)  # by window, then item
    begin = np.searchsorted(pairs[0], np.arange(len(example)))
    # Windows with the same holders share one set: it is known by the sum of its items' hashes.
    print_of = np.add.reduceat(mix(pairs[1].astype(np.uint64)), begin) if len(begin) else key[:0]
    _, shown, holders = np.unique(print_of, return_index=True, return_inverse=True)
    size = np.diff(np.append(begin, pairs.shape[1]))[shown]
    entry = np.repeat(begin[shown] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    return phrases[example], sizes[example], holders, np.repeat(np.arange(len(shown)), size), pairs[1][entry]


class _Postings:
    """One segment's postings as sorted (term, position) keys."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray):
        self.terms, self.counts = terms, counts.astype(np.int64)
        self.ends = np.cumsum(self.counts)
        self.positions = positions.astype(np.int64)
        self.keys = np.repeat(np.arange(len(terms)) << 33, self.counts) + self.positions

    def match(self, phrases: np.ndarray, sizes: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur and the positions at which they start."""
        if not len(self.terms) or not len(phrases):
            return np.empty(0, int), np.empty(0, int)
        place = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        used = np.arange(phrases.shape[1]) < sizes[:, None]
        live = np.flatnonzero(((self.terms[place] == phrases) | ~used).all(axis=1))
        place, used = place[live], used[live]
        counts = np.where(used, self.counts[place], np.iinfo(np.int64).max)
        order = np.argsort(counts, axis=1, kind="stable")
        rows = np.arange(len(live))
        rarest = place[rows, order[:, 0]]
        n = self.counts[rarest]
        windows, starts = [rows[:0]], [rows[:0]]
        cuts = np.unique(np.searchsorted(np.cumsum(n), np.arange(0, n.sum() + CANDIDATES, CANDIDATES)))
        for i, j in zip(cuts, np.append(cuts[1:], len(n)), strict=True):
            own = n[i:j]
            window = np.repeat(rows[i:j], own)
            within = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            start = self.positions[(self.ends[rarest] - n)[window] + within] - order[window, 0]
            for k in range(1, phrases.shape[1]):
                offset = order[window, k]
                wanted = (place[window, offset] << 33) + start + offset
                at = np.searchsorted(self.keys, wanted - slop)
                there = self.keys[np.minimum(at, len(self.keys) - 1)]
                good = ((there >= wanted - slop) & (there <= wanted + slop)) | ~used[window, offset]
                window, start = window[good], start[good]
            windows.append(window)
            starts.append(start)
        return live[np.concatenate(windows)], np.concatenate(starts)


def find_passages(index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 3,
                  id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Search the index for all windows of ``window`` consecutive words of the benchmark's items.

    An item with fewer words is one window.  Returns one row for each indexed row: (doc_id, n_words, n_hit,
    n_items, items_sha256, contaminated, n_near_items).  ``n_hit`` counts words inside an exact match,
    ``n_items`` the items with one, ``items_sha256`` is the digest of their sorted, comma-joined ids, and
    ``n_near_items`` counts items that have a window whose words all stand within ``slop`` words of their
    places.  Items without an id count for ``n_hit`` alone; items without words match nothing.
    """
    spark = index.sparkSession
    ship_package(spark)
    items = stored(benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).distinct(),
                   "items")
    most_words = items.agg(F.sum((F.length("text") + 1) / 2)).first()[0] or 0
    n_blocks = 1 + int(most_words) // BLOCK_WORDS
    found, holders = [], []
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).toLocalIterator()
        hits, sets = _search(index, [(r.item, word_hashes((r.text or "").encode(), ALPHANUMERIC)) for r in block],
                             window, slop, k << 32)
        found.append(hits)
        holders.append(sets)
    found, holders = (reduce(DataFrame.union, x) for x in (found, holders))

    exact = F.when(~F.col("near") & F.col("holders").isNull(), F.struct("first", "last"))
    start = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("long").alias("covered"))
    covered = F.aggregate(
        F.array_sort("spans"), start,
        lambda a, s: F.struct(F.greatest(a.end, s.last).alias("end"),
                              (a.covered + F.greatest(s.last - F.greatest(a.end, s.first - 1), F.lit(0)))
                              .alias("covered")), lambda a: a.covered)
    by_doc = stored(found.groupBy("segment", "doc").agg(
        F.collect_list(exact).alias("spans"), F.array_sort(F.collect_set(F.when(~F.col("near"), F.col("holders")))).alias("sets"),
        F.array_sort(F.collect_set(F.when(F.col("near"), F.col("holders")))).alias("near_sets"))
        .select("segment", "doc", covered.alias("n_hit"), "sets", "near_sets"), "hits")
    # Documents with the same passages share their list of items, which is put together once.
    lists = (by_doc.select(F.explode(F.array("sets", "near_sets")).alias("sets")).distinct()
             .select("sets", F.explode("sets").alias("holders")).join(holders, "holders")
             .groupBy("sets").agg(F.array_sort(F.collect_set("item")).alias("items"))
             .select("sets", F.size("items").cast("long").alias("n_items"),
                     F.sha2(F.array_join("items", ","), 256).alias("items_sha256")))
    lists = stored(lists, "item-lists")
    near = lists.select(F.col("sets").alias("near_sets"), F.col("n_items").alias("n_near_items"))
    by_doc = by_doc.join(lists, "sets", "left").join(near, "near_sets", "left").drop("sets", "near_sets")
    docs = (index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "row"))
            .select("segment", F.col("doc").cast("long").alias("doc"), "row.doc_ids", "row.n_words"))
    n_hit, n_items, n_near = (F.coalesce(c, F.lit(0).cast("long")) for c in ("n_hit", "n_items", "n_near_items"))
    return docs.join(by_doc, ["segment", "doc"], "left").select(
        F.col("doc_ids").alias("doc_id"), "n_words", n_hit.alias("n_hit"), n_items.alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        n_near.alias("n_near_items"))


def _search(index: DataFrame, items: list[tuple[str | None, np.ndarray]], window: int, slop: int,
            first_set: int) -> tuple[DataFrame, DataFrame]:
    """Hits of one block of items, and its sets of items that hold the same windows, numbered from ``first_set``.

    Hits are word ranges (first, last) of exact matches, and the sets whose windows a document holds.
    """
    spark = index.sparkSession
    phrases, sizes, holder, numbers, members = _item_windows(items, window)
    sets = pa.table({"holders": numbers + first_set, "item": pa.array([items[k][0] for k in members.tolist()], pa.string())})
    query = spark.sparkContext.broadcast((phrases, sizes, holder + first_set))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, sizes, holder = query.value
        for batch in batches:
            for row in batch.to_pylist():
                postings = _Postings(np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.uint32),
                                     np.frombuffer(row["positions"], np.uint32))
                n_words = np.array(row["n_words"], np.int64)
                begins = np.cumsum(n_words + GAP) - n_words
                for near in (False, True) if slop else (False,):
                    hit, start = postings.match(phrases, sizes, slop if near else 0)
                    doc = np.searchsorted(begins - GAP // 2, start, side="right") - 1
                    held = np.unique(np.stack((doc, holder[hit])), axis=1)
                    yield _hits(row["segment"], held[0], near, holders=held[1])
                    if near or not len(hit):
                        continue
                    first = start - begins[doc]  # overlapping windows become one range
                    doc, first, last = np.unique(np.stack((doc, first, first + sizes[hit] - 1)), axis=1)
                    opens = np.append(True, doc[1:] != doc[:-1])
                    # Furthest end so far within each document: a range may lie inside an earlier one.
                    shift = np.cumsum(opens) << 32
                    ends = np.maximum.accumulate(last + shift) - shift
                    opens[1:] |= first[1:] > ends[:-1] + 1
                    at = np.flatnonzero(opens)
                    yield _hits(row["segment"], doc[at], False, first=first[at], last=np.append(ends[at[1:] - 1], ends[-1]))

    return (index.select("segment", "n_words", "terms", "counts", "positions").mapInArrow(search, _HIT_DDL),
            spark.createDataFrame(sets))


def _hits(segment: int, doc: np.ndarray, near: bool, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_HIT_DDL``; columns that aren't given are null."""
    types = {"holders": pa.int64(), "first": pa.int32(), "last": pa.int32()}
    given = {c: pa.array(columns[c], t) if c in columns else pa.nulls(len(doc), t) for c, t in types.items()}
    return pa.RecordBatch.from_pydict({"segment": pa.array([segment] * len(doc), pa.int64()), "doc": pa.array(doc, pa.int64()),
                                       "holders": given["holders"], "near": pa.array([near] * len(doc), pa.bool_()),
                                       "first": given["first"], "last": given["last"]})
