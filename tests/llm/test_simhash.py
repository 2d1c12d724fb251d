"""SimHash groups against a comparison of every two texts. All texts are made up."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from cityflow.llm import simhash
from cityflow.llm.simhash import covering_masks, fingerprint, lowest_linked, simhash_groups

WORDS = [f"word{i}" for i in range(40)]


def slow_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids: list, prints: list[int], radius: int) -> list:
    top = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and top[a] != top[b]:
            old, new = max(top[a], top[b]), min(top[a], top[b])
            top = [new if t == old else t for t in top]
    return [min((i for i, u in zip(ids, top) if u == t and i is not None), default=None) for t in top]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_leaves_out_any_bits_of_the_radius(radius):
    masks = covering_masks(list(range(20)), radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in itertools.combinations(range(20), radius):
        assert any(not m & sum(1 << b for b in bits) for m in masks)


def test_fingerprints_count_repeats_and_keep_other_letters():
    texts = [None, "", " \n", "One", "one two", "A b\x0bC a b c a b c", "É é Ü\x1fx  ß \x85 y", " ".join(random.Random(3).choices(WORDS, k=5000))]
    assert [fingerprint(t and t.encode(), 3) for t in texts] == [slow_fingerprint(t) for t in texts]


@pytest.mark.parametrize("bucket", [1024, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, bucket):
    """With small buckets, most of them are split by further masks."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(5)
    texts = [None, "", "\t", "One", "one", "one two"]
    for _ in range(12):
        words = rng.choices(WORDS, k=150)
        texts.append(" ".join(words))
        for _ in range(rng.randrange(8)):
            words = words[:]
            words[rng.randrange(150)] = "changed"
            texts.append(" ".join(words))
    rows = [(None if i in (1, 9) else 1000 - i, t, "x", 1) for i, t in enumerate(texts)] + [(5000, texts[20], "y", 2), (5000, texts[30], "y", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, print long")
    prints = [slow_fingerprint(r[1]) for r in rows]
    expected = slow_components([r[0] for r in rows], prints, 3)
    assert len(set(expected)) < len(set(prints))
    got = sorted(map(tuple, simhash_groups(docs).collect()), key=str)
    assert got == sorted([(r[0], f"{p:016x}", c) for r, p, c in zip(rows, prints, expected)], key=str)


def test_chains_within_a_bucket_are_followed():
    prints = np.array([0, 0b111, 0b111111, 255 << 40, 0b111111111], np.uint64)
    assert lowest_linked(prints, 3).tolist() == [0, 0, 0, 3, 0]


def test_no_documents_give_no_rows(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
