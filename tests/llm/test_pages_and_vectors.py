"""Archives, URL verdicts, embedding links and components."""

import io
import math
import random

import numpy as np

from panelcast.llm import components, near_vectors, url_filter, warc


def test_components_of_random_graphs(spark):
    pick = random.Random(4)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] + [(1000, k) for k in range(1001, 1200)] + [(k, k + 1) for k in range(2000, 2060)] + [(None, 3), (5, 5)]
    root = {k: k for e in edges if None not in e for k in e}
    for _ in range(70):
        for a, b in edges:
            if None not in (a, b):
                root[a] = root[b] = min(root[a], root[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {k: v for k, v in root.items() if k != v}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    near = np.repeat(centres[:3], 40, axis=0) + 0.1 * rng.normal(size=(120, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([centres, near]))]
    rows += [(500 + k, rows[5][1]) for k in range(30)] + [(600, None), (601, [0.0] * 16), (602, [math.nan] * 16), (603, [None] * 16), (604, []), (None, rows[1][1]), (605, [1.0, 2.0])]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shards=3).collect()
    usable = [(i, np.array(v)) for i, v in rows if i is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    vectors = np.array([v / np.linalg.norm(v) for _, v in usable])
    links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    expected = {i: int(n) for (i, _), n in zip(usable, links)}
    assert {r.vec_id: r.n_links for r in got} == {i: expected.get(i, 0) for i, _ in rows}
    assert next(r for r in got if r.vec_id == 510).component_id == 5


class NarrowGraph:
    """Finds all links with wide beams, but with narrow ones only those of the first ``easy`` nodes."""

    def __init__(self, vectors, easy):
        self.vectors, self.easy = vectors, easy

    def batch_size(self):
        return 1024

    def search(self, queries, width):
        cosines = queries @ self.vectors.T
        if width < 64:
            cosines[:, self.easy :] = -2
        nodes = np.argsort(-cosines, axis=1)[:, :width]
        return nodes, np.take_along_axis(cosines, nodes, axis=1)


def test_lost_links_widen_the_beam():
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    group, lone, others = unit(1 + 0.01 * rng.normal(size=(200, 64))), unit(rng.normal(size=(100, 64))), unit(rng.normal(size=(900, 64)))
    for vectors, queries, easy, expected in ((np.concatenate([group, lone]), np.concatenate([group, lone])[rng.permutation(300)], 200, 200 * 200 + 100), (lone, np.concatenate([others, lone[:1]]), 0, 1)):
        query, _ = near_vectors._audited_links(NarrowGraph(vectors, easy), vectors, queries, 0.9, 64, 0.99)
        assert len(query) == expected


def test_vectors_of_several_lengths_link_within_each(spark):
    rows = [(0, [1.0, 2.0, 3.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 2.0, 3.1]), (5, [1.0])]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shards=2).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {0: (1, 0), 1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 0), 5: (0, 5)}


def test_url_rules_and_mined_combinations(spark):
    """Invented addresses: those with both 'win' and 'cash' are marked as bad."""
    pick = random.Random(2)
    urls = [f"http://{pick.choice(('win', 'news'))}.{pick.choice(('cash', 'blog'))}.example.com/en/{k}" for k in range(400)]
    labelled = spark.createDataFrame([(u, "win.cash" in u) for u in urls] + [(None, True), ("http://a/", None)], "url string, bad boolean")
    pages = [(1, "https://WIN.Cash.example.com/x?y"), (2, "https://win.blog.example.com/"), (3, "http://a.example.com/de/1"), (4, "http://a.example.net/en/"), (5, "http://a.example.net/fr/"), (6, None), (7, "nothing"), (8, "http://net/#x"), (8, "http://net/#x"), (None, "x://org/fr/?")]
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labelled)
    assert sorted(((r.page_id or 0, r.host, r.path, r.rule, r.verdict) for r in got.collect()), key=repr) == sorted([
        (1, "win.cash.example.com", "/x", None, "block"), (2, "win.blog.example.com", "/", None, "allow"), (3, "a.example.com", "/de/1", "example.com/de/", "block"),
        (4, "a.example.net", "/en/", "example.net/en/", "allow"), (5, "a.example.net", "/fr/", "net/", "block"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "net", "/", "net/", "block"), (8, "net", "/", "net/", "block"), (0, "org", "/fr/", "org/fr/", "allow"),
    ], key=repr)


def test_salvage_reads_all_but_the_damaged_records():
    """The archive is damaged on purpose: a flipped byte, a lost start, a gap and a missing end."""
    records = [warc.make_record("response", f"http://a/{k}", k, random.Random(k).randbytes(3000)) for k in range(12)]
    damaged = [bytes(r) for r in records]
    damaged[2] = damaged[2][:100] + bytes([damaged[2][100] ^ 255]) + damaged[2][101:]
    damaged[5] = damaged[5][7:]
    damaged[8] += b"stray bytes"
    damaged[11] = damaged[11][:-20]
    found = list(warc.read_archive(io.BytesIO(b"".join(damaged))))
    assert [int(x.headers["x-page-id"]) for x in found if isinstance(x, warc.Record)] == [0, 1, 3, 4, 6, 7, 8, 9, 10]
    gaps = [x for x in found if isinstance(x, warc.Gap)]
    assert [g.end - g.start for g in gaps] == [len(damaged[2]), len(damaged[5]), 11, len(damaged[11])]


def test_pages_come_back_from_their_archives(spark):
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/\nx", "é"), (4, "u", None), (5, "u", ""), (None, "u", "same"), (6, "u", "y" * 3_000_000), (7, "u", "z"), (7, "u", "z")]
    files = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = warc.read_archives(files).collect()
    payloads = {r.page_id: (r.payload or b"").decode() for r in got if r.record_type == "response"}
    assert payloads == {2: "same", 3: "é", 5: "", 6: "y" * 3_000_000, 7: "z"}
    expected = [(i, len((h or "").encode()), warc.base32_sha1((h or "").encode()), {1: 2, 4: 5, None: 2}.get(i)) for i, _, h in rows]
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got), key=repr) == sorted(expected, key=repr)
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.archive_pages(empty)).count() == 0
