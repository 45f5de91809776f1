"""Periodic runs: stretches of a text that repeat one phrase over and over, found on a grammar of its words.

A run is a stretch of words with smallest period ``q`` and at least ``max(12, 2 * q)`` words that no neighbouring
word extends.

Every run says a phrase of six words twice, so texts without such a phrase are done.  For the others:

1. Re-Pair gives each word an id and replaces the pairs of neighbours that occur most often by new symbols, until
   no pair occurs twice.  What is left of a text is paired too, so each text ends as one symbol.  Texts that arrive
   together share a grammar, so a passage that many of them hold has its rules once.
2. The two ends of a run lie on different sides of exactly one rule's boundary.  So each rule is searched once, for
   periodic stretches that cross its boundary.
3. These are moved to all places that the rule derives.  Those that a neighbouring word extends are parts of a
   longer run, which another rule yields; the others are the runs.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import map_columns, utf8
from staylens.llm.words import PLAIN, windows, word_hashes

#: Fewest words of a run.
SHORTEST = 12
#: Words that share a grammar; a longer text has one of its own.
SLICE = 1 << 19
#: Pairs of equal phrases measured at once.
BLOCK = 1 << 20
#: Words in a row of every run that equal those a period later.
REPEATED = SHORTEST // 2
#: Of those, this many lie on one side of any of them, with itself.
PHRASE = 4

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1220703125)


def grammar(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair the words of several texts; ``texts`` numbers the text of each word.

    Returns the rules as (start, boundary, end) of one place that each derives, and all places as rule numbers
    and starts.
    """
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int64)
    starts = np.arange(len(words))
    ends = starts + 1
    rules, numbers, places = [np.empty((0, 3), np.int64)], [starts[:0]], [starts[:0]]
    n_symbols, n_rules, repeats = len(words), 0, True
    while True:
        together = texts[:-1] == texts[1:]
        if not together.any():
            return np.concatenate(rules), np.concatenate(numbers), np.concatenate(places)
        at = np.flatnonzero(together)
        if repeats:
            _, pair, count = np.unique(symbols[at] * n_symbols + symbols[at + 1], return_inverse=True,
                                       return_counts=True)
            repeats = count.max() > 1
        if repeats:
            # Frequent pairs go first; chance decides between equals, so that rules stay shallow.
            order = count * len(count) + np.random.default_rng(len(count)).permutation(len(count))
            rank = np.zeros(len(symbols) + 1, np.int64)
            rank[at + 1] = np.where(count > 1, order, 0)[pair]
            edges = np.flatnonzero(np.diff(rank)) + 1
            first, last = np.concatenate(([0], edges)), np.concatenate((edges, [len(rank)]))
            level = rank[first]
            top = (level > np.concatenate(([0], level[:-1]))) & (level > np.concatenate((level[1:], [0])))
            # One word repeated makes a row of equal pairs; every other one of them is replaced.
            size = (last - first)[top]
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            chosen = (np.repeat(first[top], size) + inside)[inside % 2 == 0] - 1
            named = np.full(len(symbols), -1)
            named[at] = pair
            _, example, rule = np.unique(named[chosen], return_index=True, return_inverse=True)
        else:
            begin = np.flatnonzero(np.concatenate(([True], ~together)))
            inside = np.arange(len(symbols)) - np.repeat(begin, np.diff(np.append(begin, len(symbols))))
            chosen = at[inside[at] % 2 == 0]
            example = rule = np.arange(len(chosen))
        shown = chosen[example]
        rules.append(np.stack((starts[shown], starts[shown + 1], ends[shown + 1]), axis=1))
        numbers.append(n_rules + rule)
        places.append(starts[chosen])
        symbols[chosen] = n_symbols + rule
        ends[chosen] = ends[chosen + 1]
        n_rules += len(shown)
        n_symbols += len(shown)
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        symbols, starts, ends, texts = symbols[left], starts[left], ends[left], texts[left]


class _Matcher:
    """Tells how far two places of a sequence agree, by sums of powers modulo two primes.

    (Sums modulo 2**64 would be cheaper, but take different Thue-Morse sequences for equal.)
    """

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(_PRIMES, _BASES, strict=True):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate((powers, powers * (int(powers[-1]) * base % prime) % prime))
            terms = (words % np.uint64(prime)).astype(np.int64) * powers[: len(words)] % prime
            self.sums.append(np.concatenate(([0], np.cumsum(terms) % prime)))
            self.powers.append(powers)

    def equal(self, i: np.ndarray, j: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Whether the words from ``i`` to ``j`` equal those ``gap`` places later."""
        same = np.ones(len(i), bool)
        for sums, powers, prime in zip(self.sums, self.powers, _PRIMES, strict=True):
            same &= (sums[j] - sums[i]) % prime * powers[gap] % prime == (sums[j + gap] - sums[i + gap]) % prime
        return same

    def reach(self, at: np.ndarray, gap: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """Words from ``at`` on (or before it, for step -1) that equal those ``gap`` later; ``room`` at most."""
        low, high = np.zeros_like(room), room.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at, at + middle, gap) if step > 0 else self.equal(at - middle, at, gap)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``count`` numbers from ``first`` on: the range of each number, and the numbers."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, first[owner] + np.arange(len(owner)) - (np.cumsum(count) - count)[owner]


def _shortest_periods(owner: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows that stay when equal stretches of an owner keep their shortest period only."""
    order = np.lexsort((period, end, start, owner))
    rows = np.stack((owner, start, end))[:, order]
    return order[np.concatenate(([True], (np.diff(rows) != 0).any(axis=0)))[: len(order)]]


def _crossing(words: np.ndarray, rules: np.ndarray) -> tuple[np.ndarray, ...]:
    """Periodic stretches across the boundary of each rule, as rule numbers, starts, ends and periods."""
    found = [np.empty((4, 0), np.int64)]
    wide = np.flatnonzero(rules[:, 2] - rules[:, 0] >= SHORTEST)
    if len(wide):
        phrases = np.unique(windows(words, PHRASE), return_inverse=True)[1]
        n = len(words)
        keys = phrases * n + np.arange(len(phrases))
        keys.sort()
        matcher = _Matcher(words)
        low, boundary, high = rules[wide].T
        # A run reaches a whole period beyond the boundary on one side at least.  There the word beside the
        # boundary equals the one a period away, and so does a phrase that starts or ends with it.
        for word, later in ((boundary - 1, True), (boundary, False)):
            for at in (word, word - PHRASE + 1):
                fits = np.flatnonzero((at >= low) & (at + PHRASE <= high))
                key = phrases[at[fits]] * n
                reach = (high - low)[fits] // 2
                if later:
                    begin = np.searchsorted(keys, key + at[fits], "right")
                    stop = np.searchsorted(keys, key + np.minimum(high[fits] - PHRASE, at[fits] + reach), "right")
                else:
                    begin = np.searchsorted(keys, key + np.maximum(low[fits], at[fits] - reach))
                    stop = np.searchsorted(keys, key + at[fits])
                some = stop > begin
                fits, begin, count = fits[some], begin[some], (stop - begin)[some]
                cuts = np.unique(np.searchsorted(np.cumsum(count), np.arange(0, count.sum() + BLOCK, BLOCK)))
                for i, j in zip(cuts, np.append(cuts[1:], len(fits)), strict=True):
                    owner, entry = _spread(begin[i:j], count[i:j])
                    k = fits[i:j][owner]
                    other = keys[entry] % n
                    first, gap = np.minimum(at[k], other), np.abs(at[k] - other)
                    start = first - matcher.reach(first, gap, first - low[k], -1)
                    end = first + gap + matcher.reach(first, gap, high[k] - first - gap, 1)
                    long = end - start >= np.maximum(SHORTEST, 2 * gap)
                    rows = np.stack((wide[k], start, end, gap))[:, long]
                    found.append(rows[:, _shortest_periods(*rows)])
    rows = np.concatenate(found, axis=1)
    return tuple(rows[:, _shortest_periods(*rows)])


def runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows (start, end, period), by start, then period.

    ``words`` holds the word hashes of all texts, ``texts`` the ascending text number of each word.
    """
    rules, numbers, places = grammar(words, texts)
    rule, start, end, period = _crossing(words, rules)
    order = np.argsort(numbers, kind="stable")
    begin = np.searchsorted(numbers[order], rule)
    owner, entry = _spread(begin, np.searchsorted(numbers[order], rule, "right") - begin)
    shift = places[order[entry]] - rules[rule[owner], 0]
    start, end, period = start[owner] + shift, end[owner] + shift, period[owner]
    before, after = np.maximum(start - 1, 0), np.minimum(end, len(words) - 1)
    extended = (start > 0) & (texts[before] == texts[start]) & (words[before] == words[before + period])
    extended |= (end < len(words)) & (texts[after] == texts[start]) & (words[after] == words[after - period])
    rows = np.stack((start, end, period), axis=1)[~extended]
    rows = rows[_shortest_periods(np.zeros(len(rows), np.int64), *rows.T)]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _repeats(words: np.ndarray) -> bool:
    """Whether a text says any phrase twice that is as long as every run says twice."""
    phrases = np.sort(windows(words, REPEATED))
    return bool((phrases[1:] == phrases[:-1]).any())


def _collapse(text: bytes, found: np.ndarray) -> bytes:
    """The text's words joined by spaces, of each run the first period only."""
    words = text.split()
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(dropped) == 0).tolist()))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_words, runs, collapsed), one row for each row of ``docs``.

    ``runs`` lists each run's first word (from 0), length and period in words, by start, then period.
    ``collapsed`` is the text with single spaces and without what runs say again.  A null text counts as empty:
    it has no words, no runs and an empty ``collapsed``.  Repeated rows get equal results, other columns are
    ignored.  A text is searched as a whole in one task, in memory of about 200 bytes a word.
    """
    def search(batch: pa.RecordBatch) -> dict:
        texts = utf8(batch.column("text"))
        sizes, listed, collapsed, held, waiting = [], [], [], {}, 0

        def finish() -> None:
            """Find the runs of the texts held back for a common grammar."""
            lengths = np.array([len(w) for w in held.values()])
            firsts = np.cumsum(lengths) - lengths
            found = runs(np.concatenate(list(held.values())), np.repeat(np.arange(len(held)), lengths))
            cuts = np.append(np.searchsorted(found[:, 0], firsts), len(found))
            for n, k in enumerate(held):
                own = found[cuts[n] : cuts[n + 1]] - [firsts[n], firsts[n], 0]
                listed[k] = [{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()]
                collapsed[k] = _collapse(texts[k], own)
            held.clear()

        for k, text in enumerate(texts):
            words = word_hashes(text, PLAIN)
            sizes.append(len(words))
            listed.append([])
            if not _repeats(words):
                collapsed.append(b" ".join(text.split()))
                continue
            collapsed.append(b"")
            if held and waiting + len(words) > SLICE:
                finish()
                waiting = 0
            held[k] = words
            waiting += len(words)
        if held:
            finish()
        return {"doc_id": batch.column("doc_id"), "n_words": sizes, "runs": listed,
                "collapsed": [c.decode() for c in collapsed]}

    return map_columns(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), search,
                       "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                       "collapsed string")
