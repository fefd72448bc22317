"""SimHash groups compared with all pairs of fingerprints."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from dealscope.llm import simhash
from dealscope.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_fingerprints_and_groups(docs, texts):
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    rows = simhash.near_duplicates(docs).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == prints
    assert {row.doc_id: row.component_id for row in rows} == groups(links, prints)


@pytest.mark.parametrize("distance", [1, 2])
def test_every_close_pair_misses_one_bit_set(distance):
    masks = simhash.cover_masks(distance)
    for positions in combinations(range(64), distance):
        assert any(all(not mask >> bit & 1 for bit in positions) for mask in masks)


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("bucket", [256, 1])
def test_links_keep_every_connection(spark, monkeypatch, distance, bucket):
    """Also where buckets count as crowded and are linked through common neighbours."""
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", bucket)
    draw = random.Random(7)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for value in list(prints):
        for _ in range(6):
            value ^= 1 << draw.randrange(64)
            prints.add(value)
    signed = [(value - 2**64 if value >> 63 else value,) for value in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "fingerprint long"), distance).collect()
    nodes = [value for (value,) in signed]
    close = [(a, b) for a, b in combinations(nodes, 2) if ((a ^ b) % 2**64).bit_count() <= distance]
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in links)
    assert groups(links, nodes) == groups(close, nodes)


def test_components_of_chains_and_cycles(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (100, 101)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {row.node: row.root for row in rows} == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
    assert len(rows) == 44


def test_no_rows(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []
