import random

import numpy as np

from staylens.llm.periodic import periodic_runs, runs


def brute_force(words):
    """All runs, by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q) and j > i:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapsed(words, found):
    dropped = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def sequences():
    rng = random.Random(1)
    fibonacci, before = ["a", "b"], ["a"]
    while len(fibonacci) < 300:
        fibonacci, before = fibonacci + before, fibonacci
    thue_morse = ["ab"[bin(i).count("1") % 2] for i in range(3000)]
    found = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 400, fibonacci, thue_morse[:500], list("abcdef") * 2,
             [str(i) for i in range(90)] * 3, ["a"] * 30 + ["b"] + ["a"] * 30]
    for _ in range(150):
        letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice((2, 3, 5, 26))]
        words = [rng.choice(letters) for _ in range(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)):
            at, phrase = rng.randint(0, len(words)), [rng.choice(letters) for _ in range(rng.randint(1, 12))]
            words[at:at] = (phrase * 9)[: rng.randint(5, 80)]
        found.append(words)
    return found


def test_runs_match_brute_force(spark):
    texts = [None, " \n", "a\x0bb   \x85"] + [" \n".join(w) for w in sequences()]
    docs = spark.createDataFrame([(None if k == 4 else k // 2, t, 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, runs int").coalesce(1)
    rows = periodic_runs(docs).collect()
    for k, (text, row) in enumerate(zip(texts, rows, strict=True)):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = brute_force(words)
        assert row.doc_id == (None if k == 4 else k // 2) and row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == expected, text
        assert row.collapsed == collapsed(words, expected)
    assert periodic_runs(docs.limit(0)).collect() == []


def test_long_texts():
    """Thue-Morse words defeat sums modulo a power of two; a single repeated word has the most equal phrases."""
    values = np.array([7, 2**63 + 5], np.uint64)
    words = values[[bin(i).count("1") % 2 for i in range(1 << 15)]]
    found = runs(words, np.zeros(len(words), np.int64))
    for start, end, q in found.tolist():
        assert (words[start : end - q] == words[start + q : end]).all() and end - start < 3 * q
    again = np.tile(words, 2)
    assert [0, 1 << 16, 1 << 15] in runs(again, np.zeros(len(again), np.int64)).tolist()
    same = np.full(200_000, values[0])
    assert runs(same, np.zeros(len(same), np.int64)).tolist() == [[0, 200_000, 1]]
