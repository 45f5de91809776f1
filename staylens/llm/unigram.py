"""Token counts of whole texts under a unigram vocabulary.

The words of a text, each with a leading mark for its space, are cut into the pieces with the highest total log
probability.  The best score of a prefix is the same for all words that begin with it, so the distinct new words
of a batch are walked as a trie, depth first: each node's forward score is computed once, and a word's count is
stored where it ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import map_columns

SPACE = "▁"
#: Words kept per worker; the cache starts anew beyond that.
CACHED_WORDS = 400_000


def zipf_scores(model_file: str) -> dict[str, int]:
    """Pieces of a ``sentencepiece`` file with scores in millionths of a nat.

    The file ranks its pieces by frequency but holds no probabilities, so the piece of rank r gets 1 / r by
    Zipf's law.  Whole scores keep ties exact.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
    return {piece: -round(1e6 * math.log(rank)) for rank, piece in enumerate(pieces, 2)}


class PieceCounter(dict):
    """Maps words to their number of pieces.

    A character that no piece covers counts as one piece for each of its UTF-8 bytes.  Of equally likely cuts
    the one with fewest pieces counts.
    """

    def __init__(self, scores: dict[str, int]):
        super().__init__()
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte = min(scores.values(), default=0) - 10_000_000

    def learn(self, words: Iterable[str]) -> None:
        """Count the pieces of new words in one walk over their trie."""
        path = SPACE
        best = [(0, 0)]  # score and minus the number of pieces, for each prefix of the path
        self._extend(path, 1, best)
        for word in sorted(words):
            marked = SPACE + word
            shared = 1
            limit = min(len(marked), len(path))
            while shared < limit and marked[shared] == path[shared]:
                shared += 1
            del best[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                self._extend(marked, end, best)
            path = marked
            self[word] = -best[-1][1]

    def _extend(self, path: str, end: int, best: list[tuple[int, int]]) -> None:
        """Add the forward score of ``path[:end]``."""
        score, pieces = best[end - 1]
        n = len(path[end - 1].encode("utf-8", "surrogatepass"))
        found = (score + n * self.byte, pieces - n)
        for start in range(max(0, end - self.longest), end):
            piece = self.scores.get(path[start:end])
            if piece is not None:
                score, pieces = best[start]
                found = max(found, (score + piece, pieces - 1))
        best.append(found)

    def counts(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """Words and pieces of each text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = [(t or "").split() for t in texts]
        self.learn({w for found in words for w in found if w not in self})
        return [(len(found), sum([self[w] for w in found])) for found in words]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_words, n_tokens), one row for each row of ``docs``; a null text has none of either.

    ``model_file`` is the path of a ``sentencepiece`` vocabulary, read by the driver alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(zipf_scores(model_file)))

    def count(batch: pa.RecordBatch) -> dict:
        texts, found = batch.column("text").to_pylist(), []
        for k in range(0, len(texts), 1000):
            found += shared.value.counts(texts[k : k + 1000])  # the worker's own copy keeps what it has learned
        return {"doc_id": batch.column("doc_id"), "n_words": [n for n, _ in found], "n_tokens": [n for _, n in found]}

    return map_columns(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), count,
                       "doc_id long, n_words long, n_tokens long")
