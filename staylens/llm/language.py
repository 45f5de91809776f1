"""Language identification by character language models with interpolated Kneser-Ney smoothing.

Each language's model is trained on the words of labelled texts, with a boundary mark on both sides.  Its
n-grams are kept as sorted arrays of 64-bit hashes with their log probabilities, and looked up by binary
search.  A text gets the language whose model has the lowest cross-entropy per character.  A text is rejected
when that entropy lies far above what held-back training texts of its language show.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from staylens.llm.support import map_columns
from staylens.llm.words import mix

ORDER = 5
#: About so many characters of labelled text are learned for each language; the rest of its texts is not needed.
TRAINING_CHARS = 1_500_000
#: Bytes of words and their scores that a worker keeps, about, before its cache starts anew.
CACHED_BYTES = 32 << 20
#: What Python and the scores add to each entry.
ENTRY_BYTES = 200

_WORD = re.compile(r"[^\W\d_]+")
#: Blanks out the ASCII characters that are in no word.
_ASCII_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
_STEP = 0xD6E8FEB86659FD93


def _coded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each between two zeros, and the length of each with its closing zero."""
    sizes = np.array([len(w) + 1 for w in words])
    codes = np.frombuffer("".join(["\0" + w + "\0" for w in words]).encode("utf-32-le"), np.uint32)
    return codes.astype(np.uint64), sizes


def _ngrams(codes: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """N-grams of 1 to ORDER characters that end at each character but the opening marks, and their contexts.

    Both are hashes; a context is an n-gram without its last character.  An n-gram that would reach over its
    word's opening mark is 0, and so is its context.
    """
    ends = np.cumsum(sizes + 1)
    depth = np.arange(len(codes)) - np.repeat(ends - sizes - 1, sizes + 1)
    at = np.flatnonzero(depth)
    depth, grams, contexts = depth[at], [], []
    gram, context, power, before = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64), 1, 0
    for k in range(ORDER):
        letter = codes[np.maximum(at - k, 0)] + np.uint64(1)
        gram = gram + letter * np.uint64(power)
        if k:
            context = context + letter * np.uint64(before)
        grams.append(np.where(depth >= k, mix(gram, k), np.uint64(0)))
        contexts.append(np.where(depth >= k, mix(context, k), np.uint64(0)))
        power, before = power * _STEP % 2**64, power
    return grams, contexts


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return place, table[place] == wanted


@dataclass
class CharacterModel:
    """Sorted hashes of the n-grams of each order with log2 probabilities, and of contexts with back-off weights."""

    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    unseen: float

    def log2(self, grams: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        """Log probability of each character after what stands before it in its word."""
        total, live = np.zeros(len(grams[0])), np.arange(len(grams[0]))
        for k in range(ORDER - 1, -1, -1):
            inside = grams[k][live] != 0
            place, known = _find(self.grams[k], grams[k][live])
            known &= inside
            total[live[known]] += self.logs[k][place[known]]
            if k:
                place, seen = _find(self.contexts[k], contexts[k][live])
                seen &= inside & ~known
                total[live[seen]] += self.weights[k][place[seen]]
            live = live[~known]
        total[live] += self.unseen
        return total


def train(words: dict[str, int]) -> CharacterModel:
    """Fit one language's model to its words and their counts."""
    codes, sizes = _coded(list(words))
    grams, before = _ngrams(codes, sizes)
    times = np.repeat(np.array(list(words.values()), float), sizes)
    # Raw counts for the longest n-grams and those that open a word; else the number of characters before them.
    tables, parents, rests, counts = [], [], [], []
    for k in range(ORDER):
        table, first, where = np.unique(grams[k], return_index=True, return_inverse=True)
        count = np.bincount(where, times)
        if k < ORDER - 1:
            longer, at = np.unique(grams[k + 1], return_index=True)
            kinds = np.bincount(where[at[longer != 0]], minlength=len(table))
            count = np.where(kinds > 0, kinds, count)
        keep = table != 0
        tables.append(table[keep])
        counts.append(count[keep].astype(float))
        parents.append(before[k][first][keep])
        rests.append(first[keep])
    logs, contexts, weights, lower = [], [], [], None
    alphabet = len(tables[0]) + 1
    for k in range(ORDER):
        n = counts[k]
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        context, of = np.unique(parents[k], return_inverse=True)
        total, kinds = np.bincount(of, n), np.bincount(of)
        weight = discount * kinds / total
        if k:
            place, _ = _find(tables[k - 1], grams[k - 1][rests[k]])
            base = lower[place]
        else:
            base = np.full(len(n), 1 / alphabet)
        lower = np.maximum(n - discount, 0) / total[of] + weight[of] * base
        logs.append(np.log2(lower))
        contexts.append(context)
        weights.append(np.log2(weight))
    return CharacterModel(tables, logs, contexts, weights, float(weights[0][0] - np.log2(alphabet)))


@dataclass
class LanguageModels:
    """One model for each language, and the highest entropy per character that each accepts."""

    languages: list[str]
    models: list[CharacterModel]
    limits: list[float]
    scorer: _Scorer | None = None

    def words(self, words: list[str]) -> np.ndarray:
        """Log probabilities, one row for each word and one column for each language."""
        codes, sizes = _coded(words)
        grams, contexts = _ngrams(codes, sizes)
        longest = grams[0]
        for k in range(1, ORDER):
            longest = np.where(grams[k] != 0, grams[k], longest)
        # Characters with the same history have the same probability: each is looked up once.
        _, first, where = np.unique(longest, return_index=True, return_inverse=True)
        grams, contexts = [g[first] for g in grams], [c[first] for c in contexts]
        starts = np.cumsum(sizes) - sizes
        return np.stack([np.add.reduceat(m.log2(grams, contexts)[where], starts) for m in self.models], axis=1)


def _has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


class _Scorer(dict):
    """Scores texts through a cache from the pieces between ASCII separators to a row of a table.

    Most pieces are words; the pattern for words runs once on each other piece.  A row holds the log
    probabilities of the piece's words, their characters with one end mark each, and whether there is a letter.
    """

    def __init__(self, models: LanguageModels):
        super().__init__()
        self.held = 0
        self.models, self.table = models, np.empty((0, len(models.languages) + 2))

    def _rows(self, pieces: list[bytes]) -> np.ndarray:
        found = [[p] if p.isalpha() else _WORD.findall(p) for p in (p.decode() for p in pieces)]
        words, counts = [w for ws in found for w in ws], np.array([len(ws) for ws in found])
        rows = np.zeros((len(pieces), self.table.shape[1]))
        if words:
            scored = np.column_stack([self.models.words(words), [len(w) + 1 for w in words],
                                      [_has_letter(w) for w in words]])
            starts = np.cumsum(counts) - counts
            rows[counts > 0] = np.add.reduceat(scored, starts[counts > 0], axis=0)
        return rows

    def entropies(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Bits per character in each language; None where a text has no letter."""
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = 0
            self.table = self.table[:0]
        found = [t.lower().encode("utf-8").translate(_ASCII_LETTERS).split() if t else [] for t in texts]
        new = [p for p in dict.fromkeys(chain.from_iterable(found)) if p not in self]
        if new:
            self.held += sum(map(len, new)) + ENTRY_BYTES * len(new)
            self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
            self.table = np.concatenate([self.table, self._rows(new)])
        sums = [self.table.take(np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces)), axis=0).sum(axis=0)
                for pieces in found]
        return [-total[:-2] / total[-2] if total[-1] else None for total in sums]


def learn(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModels | None:
    """Train on labelled texts; None if there are none.

    The sample holds whole distinct texts with letters: for each language those with the smallest hashes, at
    least one, until they have about TRAINING_CHARS characters.  A tenth of them, or up to a quarter where they
    are few, but never the first one, is held back to set the language's limit for rejection.  Spark counts the
    words; what reaches the driver is the sample's distinct words.
    """
    place = F.pmod(F.col("hash"), F.lit(1 << 30)) + 1
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .withColumn("hash", F.xxhash64("text")).withColumn("place", place))
    # Steps of 4 % in place, so that their number is bounded and each adds little to the sample.
    steps = (rows.select("lang", "hash", "place", F.length("text").alias("chars")).distinct()
             .groupBy("lang", F.floor(F.log2("place") * 16).alias("step"))
             .agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.min("place").alias("first"), F.max("place").alias("last")))
    first, last, chars, texts = {}, {}, Counter(), Counter()
    for r in sorted(steps.collect(), key=lambda r: (r.lang, r.step)):
        if chars[r.lang] < TRAINING_CHARS:
            first.setdefault(r.lang, r["first"])
            last[r.lang] = r["last"]
            texts[r.lang] += r.n
        chars[r.lang] += r.chars
    if not first:
        return None
    # About 15 texts give a limit where a tenth would be too few.
    share = {lang: max(0.1, min(0.25, 15 / n)) for lang, n in texts.items()}

    def of_language(values: dict) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("lang")]

    chance = F.pmod(F.shiftright("hash", 30), F.lit(1000)) / 1000
    learned = (chance >= of_language(share)) | (F.col("place") == of_language(first))
    sample = rows.where(F.col("place") <= of_language(last)).select("lang", "text", learned.alias("learned")).distinct()
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    counts = (sample.where("learned").select("lang", words.alias("word"))
              .groupBy("lang", "word").count().toLocalIterator())
    vocabulary: dict[str, Counter] = {}
    for r in counts:
        vocabulary.setdefault(r.lang, Counter())[r.word] = r["count"]
    languages = sorted(vocabulary)
    models = LanguageModels(languages, [train(vocabulary[x]) for x in languages], [np.inf] * len(languages))
    scorer = _Scorer(models)
    seen: dict[str, list[float]] = {x: [] for x in languages}
    for r in sample.where("not learned and length(text) >= 20").select("lang", "text").toLocalIterator():
        bits = scorer.entropies([r.text])[0]
        if bits is not None and r.lang in seen and languages[int(bits.argmin())] == r.lang:
            seen[r.lang].append(float(bits.min()))
    # Twice the usual entropy or ten deviations above it, whichever is more: far outside of all that was held back.
    models.limits = [max(2 * np.mean(v), np.mean(v) + 10 * np.std(v)) if len(v) >= 5 else np.inf
                     for v in seen.values()]
    return models


def identify(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score and accepted to ``docs``; columns of these names are replaced.

    ``score`` is the winner's posterior when each text counts as 20 characters.  A text that is null or has no
    letter is ``und`` with score 0, and so is every text when there are no models; neither is accepted.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batch: pa.RecordBatch) -> dict:
        columns, found = dict(zip(batch.schema.names, batch.columns, strict=True)), shared.value
        texts, languages, scores, accepted = columns[text_col].to_pylist(), [], [], []
        if found and found.scorer is None:
            found.scorer = _Scorer(found)  # stays with this worker's copy of the models
        for k in range(0, len(texts), 500):
            part = texts[k : k + 500]
            for bits in found.scorer.entropies(part) if found else [None] * len(part):
                best = 0 if bits is None else int(bits.argmin())
                languages.append("und" if bits is None else found.languages[best])
                scores.append(0.0 if bits is None else float(1 / np.exp2(20 * (bits[best] - bits)).sum()))
                accepted.append(bits is not None and bool(bits[best] <= found.limits[best]))
        return columns | {"lang_pred": languages, "score": scores, "accepted": accepted}

    schema = StructType(list(docs.schema)).add("lang_pred", StringType()).add("score", DoubleType()).add(
        "accepted", BooleanType())
    return map_columns(docs, predict, schema)
