import random

from staylens.llm.neardup import near_duplicates


def word_set(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def brute_force(rows, width, threshold):
    sets = {d: word_set(t, width) for d, t in rows}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 100 * threshold * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def made_up_texts(seed=5):
    """Invented texts: graded edits of a few originals, exact copies, short texts and unrelated ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(3000)]
    rows, originals = [], [[rng.choice(vocabulary) for _ in range(n)] for n in (5, 9, 30, 120, 400)]
    for k in range(300):
        words = list(rng.choice(originals))
        for _ in range(rng.randint(0, max(1, len(words) // 20))):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((1000 - k, " ".join(w.upper() if rng.random() < 0.1 else w for w in words)))
    rows += [(2000 + k, " ".join(rng.choice(vocabulary) for _ in range(60))) for k in range(50)]
    return rows + [(1, ""), (2, None), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "\x85 x")]


def test_groups_match_brute_force(spark):
    rows = made_up_texts()
    for width in (4, 5):
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, width, 0.8)


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("staylens.llm.neardup.BLOCK", 20)
    rows = made_up_texts(6)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, 4, 0.8)


def test_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(None, text, 1), (None, None, 1), (7, text, 1), (7, text, 1), (9, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 4, None, True), (None, 0, None, True), (7, 4, 7, True), (7, 4, 7, True),
                            (9, 4, 7, False)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []
