"""Near duplicates, repeated lines, benchmark passages and fingerprints against brute force."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import decontamination, fingerprints, jaccard_join
from tidemark.operators.materialize import ensure_checkpoint_dir


def sentences(rng, n):
    return [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(rng.randint(4, 9))) + "." for _ in range(n)]


def corpus(rng):
    """Made-up texts with exact copies, copies with changed words, and unrelated ones."""
    texts = []
    for _ in range(12):
        words = " ".join(sentences(rng, 12)).split()
        for _ in range(rng.randint(1, 5)):
            changed = list(words)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(len(changed))] = "new" + str(rng.random())
            texts.append(" ".join(changed))
    return texts + texts[:4]


def components(texts, size, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        k = min(size, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return {(i, len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [2000, 3])
def test_near_duplicates_equal_brute_force(documents, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = [*corpus(random.Random(block)), None, "", "two words", "Two Words", "   "]
    found = jaccard_join.near_duplicates(documents(list(enumerate(texts))), size=4, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == components(texts, 4, 85)


def test_part_keys_are_not_left_on_disk(spark, documents):
    rng = random.Random(3)
    rows = [(k, " ".join(str(rng.random()) for _ in range(400))) for k in range(300)]
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    before = size()
    found = jaccard_join.near_duplicates(documents(rows), size=4, percent=85)
    keys = sum(jaccard_join.part_keys(jaccard_join.Shingler(4).shingles(t.encode()), 85).nbytes for _, t in rows)
    assert size() - before < keys / 2 and found.count() == len(rows)


def test_groups_with_missing_or_repeated_ids_keep_one_each(spark, documents):
    rng = random.Random(6)
    a, b, c = (" ".join(sentences(rng, 12)) for _ in range(3))
    rows = [(1, a), (2, a + " end"), (1, b), (3, b + " end"), (None, c), (None, c + " end"), (4, ""), (5, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "").collect()
    assert len(kept) == 5 and {(r.doc_id, r.text) for r in kept} > {(1, a), (1, b), (4, ""), (5, "")}


@pytest.mark.parametrize("block", [4, 30])
def test_one_large_group_of_changed_copies(documents, monkeypatch, block):
    """Copies with so many changed words that most are like the original alone, or like none."""
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    monkeypatch.setattr(jaccard_join, "VISITORS", 2)
    rng = random.Random(block)
    words = " ".join(sentences(rng, 14)).split()
    texts = []
    for k in range(45):
        changed = list(words)
        for at in rng.sample(range(len(words)), k % 6):
            changed[at] = f"new{k}x{at}"
        texts.append(" ".join(changed))
    found = jaccard_join.near_duplicates(documents(list(enumerate(texts))), size=4, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == components(texts, 4, 85)


def test_large_groups_of_unlike_texts_are_not_compared_all_with_all(documents, monkeypatch):
    """Each made-up text overlaps the next one, too little to be alike, so that all are one group in as many pieces."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    link, copies = jaccard_join._linked, []

    def counted(texts, dealt, *rest):
        copies.append(dealt.agg(F.sum(F.size("trees"))).first()[0])
        return link(texts, dealt, *rest)

    monkeypatch.setattr(jaccard_join, "_linked", counted)
    rows = [(k, " ".join(f"w{x}" for x in range(15 * k, 15 * k + 100))) for k in range(200)]
    found = jaccard_join.near_duplicates(documents(rows), size=4, percent=85).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(k, k) for k in range(200)}
    assert len(copies) == 2 and copies[1] < 15 * len(rows)


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_alike_sets_have_a_part_in_common(percent):
    rng, hashes = random.Random(percent), np.random.default_rng(percent)
    for _ in range(1500):
        n = rng.choice([1, 2, 5, 7, 8, 12, 20, 40, 100, 500])
        gone = rng.randint(0, n * (100 - percent) // 100)
        new = rng.randint(0, 100 * (n - gone) // percent - n)
        numbers = hashes.integers(0, 1 << 64, n + new, dtype=np.uint64)
        a, b = np.sort(numbers[:n]), np.sort(numbers[gone:])
        assert len(np.intersect1d(jaccard_join.part_keys(a, percent), jaccard_join.part_keys(b, percent)))


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_passages_equal_brute_force(spark, documents, block_bytes):
    rng = random.Random(5)
    pool = ["w" + str(k) for k in range(30)]
    items = [(k, " ".join(rng.choice(pool) for _ in range(rng.choice([3, 9, 10, 14, 25])))) for k in range(12)] + [(20, None), (21, "!!")]
    texts = []
    for _ in range(25):
        parts = [rng.choice(pool) for _ in range(20)]
        words = rng.choice(items[:12])[1].split()
        at = rng.randrange(20)
        texts.append(" ".join(parts[:at] + words[rng.randint(0, 3) :] + parts[at:]).upper())
    texts += [None, ""]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(documents(list(enumerate(texts))), benchmark, block_bytes=block_bytes).collect()}
    for k, text in enumerate(texts):
        words, hit, ids = (text or "").lower().split(), set(), set()
        for item, passage in items:
            p = re.findall(r"[a-z0-9]+", passage or "")
            size = min(10, len(p))
            for i in range(len(p) - size + 1 if p else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == p[i : i + size]:
                        hit |= set(range(j, j + size))
                        ids.add(str(item))
        assert {w for a, b in found[k].hits for w in range(a, b)} == hit
        assert found[k].item_ids == sorted(ids) and found[k].n_words == len(words)


def test_spans_and_common_stretches():
    text = "abcabcabd" * 20
    h, other = fingerprints.PrefixHashes(fingerprints.characters(text)), fingerprints.PrefixHashes(fingerprints.characters(text[:50] + "x" + text[51:]))
    assert h.same(0, h, 9, 30) and not h.same(0, h, 3, 30)
    assert h.common(0, other, 0) == 50 and h.common(51, other, 51) == len(text) - 51
    assert np.array_equal(h.spans(np.arange(3), np.arange(3) + 6), h.spans(np.arange(9, 12), np.arange(9, 12) + 6))


def test_fingerprints_follow_the_next_document(documents, odd_rows):
    rng = random.Random(2)
    rows = [(3 * k, " ".join(sentences(rng, 30))) for k in range(40)]
    found = {r.doc_id: r for r in fingerprints.fingerprints(documents(rows)).collect()}
    ids = sorted(found, reverse=True)
    for k, doc_id in enumerate(ids):
        r, following = found[doc_id], dict(rows)[ids[(k + 1) % len(ids)]]
        changed = fingerprints.edited(dict(rows)[doc_id], following)
        assert r.edited_fingerprint == fingerprints.PrefixHashes(fingerprints.characters(changed)).fingerprint()
        assert 0.3 < r.near_edited < 0.7 and r.near_next < 0.1
    assert fingerprints.fingerprints(documents(odd_rows)).count() == len(odd_rows)
    assert fingerprints.fingerprints(documents(odd_rows[:1])).count() == 1
    assert fingerprints.fingerprints(documents([])).count() == 0
