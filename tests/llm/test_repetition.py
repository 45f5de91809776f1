import random
import re
from collections import Counter

from staylens.llm.repetition import NGRAM_LIMITS, repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def inside_repeats(words, n):
    count = Counter(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    return {k + j for k in range(len(words) - n + 1) if count[tuple(words[k:k + n])] > 1 for j in range(n)}


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    chars = sum(map(len, words))
    shares = [sum(len(words[k]) for k in inside_repeats(words, n)) / max(chars, 1) for n in NGRAM_LIMITS]
    line_share = sum(len(x.encode()) for k, x in enumerate(lines) if x in lines[:k]) / max(len(text.encode()), 1)
    repeats = len(inside_repeats(words, 3))
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    kept = not failed and line_share <= 0.2 and all(
        s <= limit for s, limit in zip(shares, NGRAM_LIMITS.values(), strict=True))
    return (len(words), chars, sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeats,
            failed, kept)


def test_rules_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\x0b", "a", "a a a a", "\x85 \xa0 é\n\n", "#a$ <b>\n#a$ <b>"]
    for _ in range(150):
        vocabulary = [f"wört{k}|" if k % 9 == 0 else f"w{k}" for k in range(rng.choice((5, 60, 2000)))]
        words = [rng.choice(vocabulary) for _ in range(rng.choice((30, 49, 50, 200)))]
        for _ in range(rng.randint(0, 4)):
            a, b = rng.randrange(len(words)), rng.randrange(len(words))
            words[a:a] = words[b:b + rng.randint(2, 15)]
        text = "".join(w + rng.choice("    \n\t") for w in words)
        texts.append(text + "\n" + "\n".join(rng.choice(text.split("\n")) for _ in range(rng.randint(0, 3))))
    rows = [(None if k == 3 else k // 2, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").coalesce(1)
    found = [tuple(r)[:8] for r in repetition_rules(docs).collect()]
    assert found == [(d, *brute_force(t)) for d, t, _ in rows]
    assert {r[7] for r in found} == {True, False}
    assert repetition_rules(docs.limit(0)).collect() == []
