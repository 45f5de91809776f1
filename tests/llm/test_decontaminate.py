import hashlib
import random
import re
import time

from staylens.llm import decontaminate
from staylens.llm.decontaminate import build_index, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            b = words(item)
            n = min(10, len(b))
            for k in range(len(b) - n + 1 if n else 0):
                for s in range(len(w) - n + 1):
                    if w[s:s + n] == b[k:k + n]:
                        hit.update(range(s, s + n))
                        if item_id is not None:
                            found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def made_up_tables(seed=3):
    """Invented texts in which passages of the items occur whole, in part and twice."""
    rng = random.Random(seed)
    vocabulary = ["der", "été", "Word", "x1", "of", "the"] + [f"v{k}" for k in range(40)]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.choice((3, 10, 25))))) for k in range(20)]
    items += [(20, None), (21, "  "), (None, "only here without an id"), (5, "a second text for five")]
    docs = []
    for k in range(80):
        parts = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            item = (rng.choice(items)[1] or "").upper().split()
            a = rng.randint(0, 5)
            at = rng.randint(0, len(parts))
            parts[at:at] = item[a:a + rng.randint(5, 20)]
        docs.append((k // 2 if k else None, rng.choice((" ", ", ", "\n")).join(parts)))
    return docs + [(99, None), (99, ""), (100, "only here; WITHOUT an id!")], items


def check(spark, docs, items):
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    found = find_passages(index, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == brute_force(docs, items)
    assert all(r.n_near_items >= r.n_items for r in found)


def test_matches_brute_force(spark):
    check(spark, *made_up_tables())


def test_many_segments_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SEGMENT_WORDS", 500)
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 400)
    check(spark, *made_up_tables(4))


def test_proximity_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item), (2, item.replace("five", "five and a")), (3, item.replace("five", "or"))]
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_near_items) for r in find_passages(index, items).collect()}
    assert found == {1: (10, 1), 2: (0, 1), 3: (0, 0)}
    assert all(r.n_hit == 0 for r in find_passages(index, items.limit(0)).collect())
    empty = build_index(spark.createDataFrame([], "doc_id long, text string"))
    assert find_passages(empty, items).collect() == []


def test_short_item_inside_a_longer_one_with_the_same_id(spark):
    item = "one two three four five six seven eight nine ten"
    check(spark, [(1, item), (2, item + " and two three")], [(1, item), (1, "two three"), (None, item), (None, "six")])


def test_items_with_one_opening(spark):
    """Thousands of invented questions under one instruction, which some documents quote."""
    opening = " ".join(f"o{k}" for k in range(30))
    items = [(k, f"{opening} q{k} " + " ".join(f"w{k}x{j}" for j in range(12))) for k in range(20_000)]
    docs = [(k, f"{opening} and more") for k in range(300)] + [(1000, items[7][1]), (1001, "o1 o2 o3")]
    began = time.process_time()
    index = build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    found = {r.doc_id: r for r in find_passages(index, spark.createDataFrame(items, "item_id long, text string")).collect()}
    everyone = hashlib.sha256(",".join(sorted(str(k) for k in range(20_000))).encode()).hexdigest()
    assert all((found[k].n_hit, found[k].n_items, found[k].items_sha256) == (30, 20_000, everyone) for k in range(300))
    assert (found[1000].n_hit, found[1000].n_items, found[1001].n_hit) == (43, 20_000, 0)
    assert time.process_time() - began < 60
