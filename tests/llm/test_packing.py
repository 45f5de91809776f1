import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm import packing
from staylens.llm.tokens import WordEncoder


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = ["", "İa, straße ΑΣ. it's don't I'LL 12.5 Áb é x\x85y z\xa0w <|endoftext|> a<|startoftext|>b",
       "中文, ﬁ ½ \x1c \x00 ª º a. .. , . µ ÿ Ÿ 🙂 'S's.\r\n\tWord, WORD. Été"]


def test_words_give_the_ids_of_the_whole_text(path):
    words, whole = WordEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in ODD:
        found = np.frombuffer(words.encode(text), words.dtype).tolist()
        assert found == whole.encode(text, add_special_tokens=False).ids


def made_up_docs(n=400, seed=1):
    rng = random.Random(seed)
    rows = [(k // 2, " ".join(f"word{rng.randrange(99)}" for _ in range(rng.choice((1, 30, 300, 900)))),
             rng.choice("aaaab"), k) for k in range(n)]
    return rows + [(None, None, None, 0), *((k, t, "odd", 0) for k, t in enumerate(ODD))]


def check_pieces(rows, pieces, path, length):
    whole = Tokenizer.from_file(path)
    expected = defaultdict(int)
    for doc_id, text, source, _ in rows:
        expected[doc_id, source or "", np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
                 .tobytes()] += 1
    assert all(len(p.ids) == 4 * p.length and p.length > 0 for p in pieces)
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append(p)
    sizes = []
    for group in by_sequence.values():
        group.sort(key=lambda p: p.offset)
        assert [p.offset for p in group] == [sum(q.length for q in group[:k]) for k in range(len(group))]
        sizes.append(sum(p.length for p in group))
    assert all(s == length or s.bit_count() == 1 for s in sizes) and max(sizes) <= length
    assert sum(s < length for s in sizes) <= length.bit_length()
    # Every document's tokens are all there once: pieces tile the documents with their id.
    total = sum(len(k[2]) * n for k, n in expected.items())
    assert sum(len(p.ids) for p in pieces) == total
    for (doc_id, source, ids), n in expected.items():
        starts = [p for p in pieces if (p.doc_id, p.source, p.doc_tokens) == (doc_id, source, len(ids) // 4)]
        covered = sum(p.length for p in starts if ids[4 * p.start:4 * (p.start + p.length)] == p.ids)
        assert covered >= n * len(ids) // 4
    return by_sequence


def test_pieces_tile_all_documents(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_DOCS", 90)
    monkeypatch.setattr(packing, "GRAIN", 64)
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length int").repartition(5)
    pieces = packing.pack(docs, path, length=512).collect()
    windows = check_pieces(rows, pieces, path, 512)
    share = sum(p.length for p in pieces if p.source == "b") / sum(p.length for p in pieces)
    served = 0
    for k in range(len(windows) - 10):  # the mixture holds throughout, within a few pieces
        served += sum(p.length for p in windows[k] if p.source == "b") - share * 512
        assert abs(served) <= 3 * 512
    assert packing.pack(docs.limit(0), path).collect() == []


def test_target_weights(spark, path):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length int")
    pieces = packing.pack(docs, path, length=512, weights={"a": 0.5, "b": 0.5}).collect()
    windows = check_pieces(rows, pieces, path, 512)
    early = [p for k in range(len(windows) // 4) for p in windows[k]]
    assert 0.4 <= sum(p.length for p in early if p.source == "b") / sum(p.length for p in early) <= 0.6
