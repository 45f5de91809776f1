import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import language
from staylens.llm.language import LanguageModels, identify, learn, train


def test_word_probabilities_sum_to_one():
    models = LanguageModels(["x"], [train({"abab": 3, "abc": 2, "cab": 1, "b": 5, "bca": 1, "ca": 2, "aab": 1})], [0])
    words, mass = [""], 2.0 ** models.words([""])[0, 0]
    for _ in range(7):  # z stands for all letters that were never seen
        words = [w + c for w in words for c in "abcz"]
        mass += (2.0 ** models.words(words)).sum()
    assert 0.97 < mass <= 1.0001


def plain_kneser_ney(words, order):
    """Probability of a word by the definition of interpolated Kneser-Ney, on plain dictionaries."""
    seen, before = Counter(), defaultdict(set)
    for word, n in words.items():
        marked = f"<{word}>"
        for end in range(2, len(marked) + 1):
            for start in range(max(end - order, 0), min(end, len(marked))):
                if end - start > 1 or start > 0:
                    seen[marked[start:end]] += n
                if start and end - start < order:
                    before[marked[start:end]].add(marked[start - 1])
    counts = {g: len(before[g]) if g in before else n for g, n in seen.items()}
    held, followers, discounts = Counter(), Counter(), {}
    for gram, n in counts.items():
        held[gram[:-1]] += n
        followers[gram[:-1]] += 1
    for size in range(1, order + 1):
        once, twice = (sum(n == k for g, n in counts.items() if len(g) == size) for k in (1, 2))
        discounts[size] = once / (once + 2 * twice) if once and twice else 0.5
    alphabet = sum(len(g) == 1 for g in counts) + 1

    def chance(gram):
        lower = chance(gram[1:]) if len(gram) > 1 else 1 / alphabet
        context, discount = gram[:-1], discounts[len(gram)]
        if context not in held:
            return lower
        return (max(counts.get(gram, 0) - discount, 0) + discount * followers[context] * lower) / held[context]

    return lambda word: np.prod([chance(f"<{word}>"[max(end - order, 0):end]) for end in range(2, len(word) + 3)])


def test_probabilities_equal_the_plain_definition():
    rng = random.Random(5)
    words = {"".join(rng.choices("abcd", (6, 3, 2, 1), k=rng.randint(1, 9))): rng.randint(1, 9) for _ in range(150)}
    plain = plain_kneser_ney(words, language.ORDER)
    asked = ["".join(w) for n in range(5) for w in product("abdz", repeat=n)] + [*words, "abcdabcdabcd"]
    found = LanguageModels(["x"], [train(words)], [0]).words(asked)[:, 0]
    assert np.allclose(2.0**found, [plain(w) for w in asked], rtol=1e-9, atol=0)


def test_held_out_accuracy_and_rejection(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = learn(docs.where(~held_out))
    assert models.languages == sorted(r.lang for r in docs.select("lang").distinct().collect())
    found = identify(docs.where(held_out), models).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert np.mean([r.accepted for r in found]) > 0.99 and all(0 <= r.score <= 1 for r in found)
    # Texts made up for the test: nothing to read, and letters that no model has seen.
    odd = spark.createDataFrame([(k, t, 0) for k, t in enumerate((None, "", "12 ² !", "中文字符 Ωμέγα Привет"))],
                                "doc_id long, text string, score int")
    found = {r.doc_id: r for r in identify(odd, models).collect()}
    assert all((found[k].lang_pred, found[k].score, found[k].accepted) == ("und", 0.0, False) for k in range(3))
    assert found[3].lang_pred in models.languages and not found[3].accepted
    assert learn(docs.limit(0)) is None
    assert {r.lang_pred for r in identify(odd, None).collect()} == {"und"}


def test_every_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_CHARS", 2000)
    # Made-up texts: many copies of one beside a few others, a few long ones, and a single one beside digits.
    rows = [("aa", "copied words " * 20)] * 2000 + [("aa", f"plain text {'abcdefgh'[k]} " * 10) for k in range(8)]
    rows += [(f"long{k}", f"some chapter of book {'abcdefgh'[k]} " * 20_000) for k in range(8)]
    rows += [("one", "single")] + [("one", str(k)) for k in range(50)] + [("none", "12"), (None, "text")]
    models = learn(spark.createDataFrame(rows, "lang string, text string"))
    assert models.languages == ["aa", *(f"long{k}" for k in range(8)), "one"]
    words = spark.createDataFrame([("plain text",)], "text string")
    assert identify(words, models).first().lang_pred == "aa"
