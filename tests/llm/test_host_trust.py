"""URL rules by hand, and the spread of trust against a dense computation. All hosts are made up."""

import numpy as np

from votecast.llm.host_trust import judge_pages, propagate


def test_rules_and_odd_urls(spark):
    urls = {
        "https://a.example.com/fr/1?x": ("a.example.com", "/fr/1", "com/", "allow"),
        "https://A.Example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/#t": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "ftp://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "x://y://z/es/": ("y:", "//z/es/", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, None) for i, url in enumerate(urls)]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(urls.values())
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    link = '<a class="x" href="https://{}/p">go</a>'
    rows = [(1, "http://farm.org/", link.format("bad.net")), (2, "http://bad.net/es/", ""), (3, "http://good.org/", link.format("fine.org"))]
    got = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "allow"}


def test_scores_equal_a_dense_computation(spark):
    links = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 1.0)]
    got = propagate(spark.createDataFrame(links, "source string, target string, weight double"), spark.createDataFrame([("a", 1.0, 0.0), ("c", 0.0, 1.0)], "host string, trust double, distrust double"))
    forward = np.zeros((3, 3))
    for source, target, weight in links:
        forward["abc".index(target), "abc".index(source)] = weight
    back = forward.T / forward.T.sum(axis=0)
    scores = {r.host: (r.trust, r.distrust) for r in got.collect()}
    for k, (matrix, seed) in enumerate(((forward, [1, 0, 0]), (back, [0, 0, 1]))):
        rank = np.linalg.solve(np.eye(3) - 0.85 * matrix, 0.15 * np.array(seed))
        assert np.allclose([scores[h][k] for h in "abc"], rank, atol=1e-5)


def test_scores_reach_hosts_many_links_away(spark):
    links = [(f"h{i}", f"h{i + 1}", 1.0) for i in range(30)]
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("h30", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: r for r in propagate(spark.createDataFrame(links, "source string, target string, weight double"), seeds).collect()}
    assert all(abs(got[f"h{i}"].trust - 0.15 * 0.85**i) < 1e-5 and abs(got[f"h{30 - i}"].distrust - 0.15 * 0.85**i) < 1e-5 for i in range(31))
    assert got["h30"].trust > 0
