import random
import re

import numpy as np
import pytest

from staylens.llm.linktrust import DAMPING, PRECISION, Rule, judge_urls, spread

RULES = [Rule.parse(*r) for r in (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                                  ("block", "net/es/"), ("block", "bad.org/"))]


def expected(url):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups() if url and "://" in url else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_and_link_trust(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = [("http://a.example.com/en/1", ""), ("https://WWW.Example.com/en/1?q=http://b.net/es/", ""),
             ("x://example.com/de#/en/", None), ("http://example.com", ""), ("http://a.net/es/2", ""),
             ("http://a.net/ess", ""), ("http://notcom/", ""), (None, link.format("bad.org")), ("no scheme", ""),
             ("a\nb://h.org/p\nq?r", ""), ("http://bad.org/", link.format("BAD.org")), ("http://bad.org/2", ""),
             ("http://farm.org/", link.format("bad.org")), ("http://farm.org/", link.format("bad.org")),
             ("http://good.org/", link.format("other.org")), ("http://m.farm.org/", ""), (None, None)]
    rows = [(None if k == 3 else k // 2, u, h, "x") for k, (u, h) in enumerate(pages)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    found = judge_urls(docs, RULES).collect()
    assert sorted(((r.page_id, r.host, r.path, r.rule) for r in found), key=str) == sorted(
        ((r[0], *expected(r[1])[:3]) for r in rows), key=str)
    for r in found:
        if r.rule:
            assert r.verdict == {x.host + x.path: x.verdict for x in RULES}[r.rule]
    verdicts = {r.host: r.verdict for r in found if not r.rule}
    assert verdicts["farm.org"] == "block"  # both its pages link to a blocked host
    assert verdicts["good.org"] == verdicts["notcom"] == verdicts[""] == "allow"
    assert judge_urls(docs.limit(0), RULES).collect() == []


def test_scores_match_a_direct_sum(spark):
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "d", 2)]
    seeds = spark.createDataFrame([("a", 4.0, 0.0), ("d", 0.0, 2.0)], "host string, trust double, distrust double")
    found = {r.host: r for r in spread(seeds, spark.createDataFrame(edges, "source string, target string, links int"))
             .collect()}
    b, c = 4 * DAMPING / 4, 4 * DAMPING * 3 / 4
    c += b * DAMPING
    assert [found[h].trust for h in "abcd"] == pytest.approx([4, b, c, c * DAMPING])
    c = 2 * DAMPING
    b = c * DAMPING / 4
    assert [found[h].distrust for h in "dcba"] == pytest.approx([2, c, b, c * DAMPING * 3 / 4 + b * DAMPING])


def test_scores_solve_the_equations_of_a_random_graph(spark):
    rng, n = random.Random(8), 12
    links = np.zeros((n, n))
    for _ in range(40):
        a, b = rng.sample(range(n), 2)
        links[a, b] = rng.randint(1, 5)
    trust, distrust = (np.array([rng.choice([0.0, 0.0, 1.0, 6.0]) for _ in range(n)]) for _ in range(2))

    def solved(start, weights):
        """Scores x with x = start + DAMPING * (what the neighbours pass on of x)."""
        shares = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(np.eye(n) - DAMPING * shares.T, start)

    graph = spark.createDataFrame([(str(a), str(b), int(links[a, b])) for a, b in np.argwhere(links)],
                                  "source string, target string, links int")
    seeds = spark.createDataFrame([(str(k), float(trust[k]), float(distrust[k])) for k in range(n)],
                                  "host string, trust double, distrust double")
    found = {int(r.host): (r.trust, r.distrust) for r in spread(seeds, graph).collect()}
    want = np.column_stack([solved(trust, links), solved(distrust, links.T)])
    assert np.allclose([found.get(k, (0, 0)) for k in range(n)], want, atol=PRECISION)


def test_distrust_follows_chains_beside_many_unrelated_pages(spark):
    link = '<a href="https://{}/x">x</a>'
    pages = ([(f"http://shop{k}.com/", "") for k in range(100)] + [("http://spam.net/es/", "")] * 4
             + [("http://a.org/", link.format("spam.net"))] + [("http://a.org/", "")] * 399
             + [("http://z.org/", link.format("a.org"))])
    docs = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.host: r for r in judge_urls(docs, RULES).collect()}
    # A large host hands on all its distrust, though each of its own pages has little.
    assert found["a.org"].distrust == pytest.approx(4 * DAMPING) and found["a.org"].verdict == "allow"
    assert found["z.org"].distrust == pytest.approx(4 * DAMPING**2) and found["z.org"].verdict == "block"
