"""Pack tokenized documents into fixed windows with a controlled mixture of sources.

Each source is a queue of its documents.  Every document gets a due time: the share of its source's queue that
stands before it, stretched by the source's target weight.  Tasks own equal slices of that time, so each packs
its own windows.  Within a slice the source that is most in deficit is served next, until it has caught up with
the one behind it.  What a source is served too much or too little stays in its due time, so deficits carry
over from window to window and from slice to slice.

Slices follow each other without a gap: a window that starts in one slice is filled up by the next.  The last
window is cut into powers of two, so no window has padding.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.support import stored
from staylens.llm.tokens import encoder
from staylens.session import ship_package

#: Documents that one task packs.
SLICE_DOCS = 20_000
#: Least number of tokens taken from a longer document at a time.
GRAIN = 512

_PLAN = "row_id long, starts array<long>, lengths array<long>, sequences array<long>, offsets array<long>"
_PIECE = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids", pa.binary())])
_PIECE_DDL = ("doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """Store (row_id, doc_id, source, n_tokens, ids) of every row; ``ids`` ends with ``end_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, row_id = encoder(shared.value), TaskContext.get().partitionId() << 40
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            ids = [words.encode(t or "") + end for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row_id, row_id + len(ids)), pa.int64()), batch.column(0), batch.column(1),
                 pa.array([len(x) // words.dtype.itemsize for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["row_id", "doc_id", "source", "n_tokens", "ids"])
            row_id += len(ids)

    columns = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(source_col).cast("string"), F.lit("")),
                          F.col(text_col))
    return stored(columns.mapInArrow(run, "row_id long, doc_id long, source string, n_tokens long, ids binary"),
                  "token-ids")


def _due_times(docs: DataFrame, weights: dict[str, float] | None, n_docs: int, total: int) -> DataFrame:
    """Add ``due`` (0 to 1) and ``rate`` (tokens of the source per unit of due time) to (row_id, source, n_tokens)."""
    bucket = F.pmod(F.xxhash64("row_id"), F.lit(n_docs // SLICE_DOCS + 1))
    dealt = docs.withColumn("bucket", bucket)
    sums = dealt.groupBy("source", "bucket").agg(F.sum("n_tokens").alias("held"))
    queue = Window.partitionBy("source")
    before = sums.select(
        "source", "bucket", F.sum("held").over(queue).alias("size"),
        (F.sum("held").over(queue.orderBy("bucket")) - F.col("held")).alias("before"))
    within = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("row_id"), "row_id")
    place = F.col("before") + F.sum("n_tokens").over(within) - F.col("n_tokens")
    # A source's own phase keeps the single documents of many small sources from falling due all at once.
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    share = F.col("size") / total
    if weights:
        target = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")]
        ends = before.select("source", (share / F.coalesce(target, share)).alias("end")).distinct()
        last = ends.agg(F.max("end")).first()[0]
        end = share / F.coalesce(target, share) / last
    else:
        end = F.lit(1.0)
    return (dealt.join(before, ["source", "bucket"])
            .select("row_id", "source", "n_tokens", (F.col("size") / end).alias("rate"),
                    ((place + phase * F.col("n_tokens")) / F.col("size") * end).alias("due")))


def _place(at: int, total: int, length: int) -> tuple[int, int, int]:
    """Sequence, offset and free room at a position of the packed stream."""
    full, tail = divmod(total, length)
    if at < full * length:
        return at // length, at % length, length - at % length
    sequence, left, within = full, tail, at - full * length
    while True:
        size = 1 << (left.bit_length() - 1)
        if within < size:
            return sequence, within, size - within
        sequence, left, within = sequence + 1, left - size, within - size


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
         weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source") -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words never join across white space.  ``weights``
    are target shares of tokens by source; by default, and for sources it leaves out, the share they hold.
    Each token lies in exactly one piece, so a source that is wanted more often than it lasts ends sooner.

    Returns one row for each piece: (doc_id, source, start, length, doc_tokens, sequence_id, offset, ids), with
    ``ids`` as little-endian 32-bit integers.  A null text is a document of ``end_id`` alone, a null source is
    the source ''.  Repeated rows are separate documents.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    dtype = encoder(tokenizer_json).dtype
    tokens = tokenize(docs, tokenizer_json, end_id, id_col, text_col, source_col)
    n_docs, total = tokens.agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    n_slices = n_docs // SLICE_DOCS + 1
    due = _due_times(tokens.select("row_id", "source", "n_tokens"), weights, n_docs, max(total, 1))
    sliced = stored(due.withColumn("slice", F.least(F.floor(F.col("due") * n_slices), F.lit(n_slices - 1))), "due")
    sums = sliced.groupBy("slice").agg(F.sum("n_tokens").alias("held")).withColumn("block", F.floor(F.col("slice") / 1000))
    blocks = sums.groupBy("block").agg(F.sum("held").alias("all"))
    blocks = blocks.select("block", (F.sum("all").over(Window.orderBy("block")) - F.col("all")).alias("earlier"))
    begins = sums.join(blocks, "block").select(
        "slice", (F.col("earlier") + F.sum("held").over(Window.partitionBy("block").orderBy("slice"))
                  - F.col("held")).alias("begin"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["due", "row_id"], ignore_index=True)
        at, queues = int(rows.begin[0]), defaultdict(list)
        for k in range(len(rows) - 1, -1, -1):
            queues[rows.source[k]].append(k)
        ids, sizes, due_at, rates = (rows[c].tolist() for c in ("row_id", "n_tokens", "due", "rate"))
        heap = [(due_at[q[-1]], s) for s, q in queues.items()]
        heapq.heapify(heap)
        taken, cuts = [0] * len(rows), [([], [], [], []) for _ in ids]
        while heap:
            time, source = heapq.heappop(heap)
            k = queues[source][-1]
            deficit = math.ceil((heap[0][0] - time) * rates[k]) if heap else length
            room = length
            want = min(sizes[k] - taken[k], max(GRAIN, deficit))
            while want:
                sequence, offset, room = _place(at, total, length)
                n = min(want, room)
                for column, value in zip(cuts[k], (taken[k], n, sequence, offset), strict=True):
                    column.append(value)
                taken[k], at, want = taken[k] + n, at + n, want - n
                time += n / rates[k]
                if n == room:
                    break  # the next window starts with the source that is most in deficit by now
            if taken[k] == sizes[k]:
                queues[source].pop()
                if not queues[source]:
                    continue
                time = due_at[queues[source][-1]]
            heapq.heappush(heap, (time, source))
        return pd.DataFrame([(i, *c) for i, c in zip(ids, cuts, strict=True)],
                            columns=["row_id", "starts", "lengths", "sequences", "offsets"])

    plan = sliced.join(begins, "slice").groupBy("slice").applyInPandas(fill, _PLAN)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, source, n, ids, *pieces in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(ids, dtype).astype("<u4")
                out += [(doc_id, source, a, m, n, s, o, ids[a : a + m].tobytes())
                        for a, m, s, o in zip(*pieces, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                zip(*out, strict=True) if out else [[]] * len(_PIECE), _PIECE, strict=True)], schema=_PIECE)

    return (tokens.join(plan, "row_id")
            .select("doc_id", "source", "n_tokens", "ids", "starts", "lengths", "sequences", "offsets")
            .mapInArrow(cut, _PIECE_DDL))
