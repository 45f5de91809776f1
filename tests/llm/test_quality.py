import random
from itertools import combinations

import numpy as np

from staylens.llm import quality
from staylens.llm.quality import features, learn, score_texts

SCHEMA = "doc_id long, text string, label int, kind string, score string"


def documents(n, first=0):
    """Made-up texts: good ones are sentences, bad ones bear symbols or shout; some words occur in either."""
    rng, rows = random.Random(first), []
    for k in range(n):
        words = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 90))]
        good = rng.random() < 0.7
        text = " ".join(words) + "." if good else " ".join(w + rng.choice(("###", "$$$", "")) for w in words).upper()
        rows.append((first + k, text, int(good), rng.choice("xy"), "x"))
    return rows


def test_pairs_match_brute_force():
    rng = np.random.default_rng(1)
    ids, values, sizes = rng.integers(0, 50, 60), rng.random(60), np.array([20, 1, 39])
    model = quality.fit(ids, values, sizes, np.array([1.0, 0.0, 1.0]))
    scores, _ = model.raw_scores(ids, values, np.array([0, 20, 21]))
    for k, (i, j) in enumerate([(0, 20), (20, 21), (21, 60)]):
        pairs = sum(model.vectors[ids[a]] @ model.vectors[ids[b]] * values[a] * values[b]
                    for a, b in combinations(range(i, j), 2))
        assert np.isclose(scores[k], model.bias + model.weights[ids[i:j]] @ values[i:j] + pairs)


def test_held_out_accuracy(spark):
    train = spark.createDataFrame(documents(800), SCHEMA)
    model = learn(train, train.union(train.limit(3)), metadata=("kind",))
    rows = documents(300, first=10_000)
    odd = [(1, None, None, None, None), (2, "", 0, "x", "a"), (None, rows[0][1], 0, rows[0][3], ""),
           (None, rows[0][1], 1, rows[0][3], ""), (3, "word " * 400_000, 1, "y", "")]
    found = score_texts(spark.createDataFrame(rows + odd, SCHEMA).coalesce(1), model).collect()
    right = [(r.score >= 0.5) == bool(row[2]) for r, row in zip(found, rows)]
    assert sum(right) >= 0.97 * len(rows)
    assert [r.doc_id for r in found] == [r[0] for r in rows + odd] and all(0 <= r.score <= 1 for r in found)
    assert found[-2].score == found[-3].score == found[0].score


def test_sampling_and_empty_tables(spark):
    train = spark.createDataFrame(documents(400), SCHEMA)
    part = learn(train, train, training_chars=100_000)
    found = score_texts(train, part).collect()
    assert sum((r.score >= 0.5) == bool(row[2]) for r, row in zip(found, documents(400))) > 350
    untrained = learn(train.limit(0), train)
    assert all(abs(r.score - 0.5) < 0.01 for r in score_texts(train, untrained).collect())
    assert score_texts(train.limit(0), untrained).collect() == []


def test_empty_text_has_structure_only():
    ids, values = features(b"", ["kind=x"])
    assert len(ids) == quality._MEASURES + 1 and (values == 0.5).all()
