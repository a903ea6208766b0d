"""SimHash groups against a comparison of all pairs."""

import random

import xxhash

from votecast.llm import simhash_dedup
from votecast.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    """Smallest node reachable from each."""
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_groups_equal_those_of_all_pairs(odd_docs, odd_rows):
    prints = {row[0]: plain_fingerprint(row[1]) for row in odd_rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    root = plain_components(prints, linked)
    got = simhash_dedup.simhash_groups(odd_docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(d, f"{prints[d]:016x}", root[d]) for d in prints}
    assert len(got) == len(odd_rows)


def test_links_connect_what_lies_within_the_distance(spark, monkeypatch):
    """Around one value lie more fingerprints than a bucket compares pair by pair."""
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(200)}
    for centre in list(values)[:3]:
        for _ in range(150):
            value = centre
            for _ in range(rng.randrange(1, 5)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    for distance in (1, 2):
        linked = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
        want = plain_components(signed, linked)
        for bucket in (10, 64):
            monkeypatch.setattr(simhash_dedup, "PAIRWISE_BUCKET", bucket)
            links = [tuple(r) for r in simhash_dedup.near_links(frame, distance).collect()]
            assert plain_components(signed, links) == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 300: 200}


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash_dedup.drop_near_duplicates(odd_docs)
    groups = simhash_dedup.simhash_groups(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups.collect()})
    assert simhash_dedup.simhash_groups(no_docs).count() == 0
