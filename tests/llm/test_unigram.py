import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from staylens.llm.unigram import SPACE, PieceCounter, count_tokens, zipf_scores


def brute_force(word, scores, byte):
    """Best cut by trying all of them."""
    def cuts(rest):
        if not rest:
            yield 0, 0
        for n in range(1, len(rest) + 1):
            own = scores.get(rest[:n])
            options = [(own, 1)] if own is not None else []
            if n == 1:
                options.append((byte * len(rest[0].encode()), len(rest[0].encode())))
            for score, pieces in options:
                for s, p in cuts(rest[n:]):
                    yield score + s, p - pieces
    return -max(cuts(SPACE + word))[1]


def test_counts_match_all_cuts():
    rng = random.Random(4)
    pieces = {"".join(rng.choice("abé" + SPACE) for _ in range(rng.randint(1, 4))) for _ in range(30)}
    scores = {p: -rng.randint(1, 9) * 1_000_000 for p in sorted(pieces)}
    counter = PieceCounter(scores)
    words = {"".join(rng.choice("abéc") for _ in range(rng.randint(1, 9))) for _ in range(300)}
    counter.learn(list(words)[:150])
    counter.learn(words)
    assert {w: counter[w] for w in words} == {w: brute_force(w, scores, counter.byte) for w in words}


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_match_a_unigram_tokenizer(spark, path):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    vocabulary = [("<unk>", 0.0), *((p, s / 1e6) for p, s in zipf_scores(path).items())]
    whole = Tokenizer(models.Unigram(vocabulary, 0, False))
    whole.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    same = [found[d] == len(whole.encode(t).ids) for d, t in texts.items()]
    assert sum(same) >= 0.98 * len(same)  # ties may be cut in another way


def test_odd_rows(spark, path):
    rows = [(1, None, 0), (None, "", 0), (2, " \n ", 0), (3, "the the 中\U0001F642", 0), (3, "x" * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").coalesce(1)
    found = [tuple(r) for r in count_tokens(docs, path).collect()]
    assert [f[:2] for f in found] == [(1, 0), (None, 0), (2, 0), (3, 3), (3, 1)] and found[4][2] > 1000
    assert count_tokens(docs.limit(0), path).collect() == []
