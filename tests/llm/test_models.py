"""Trained models on held-out rows, personal data against a plain scanner, and the language model against plain counting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tidemark.llm import katz, personal_data, quality, toxicity

WORDS = ["the", "of", "river", "stone", "light", "walk", "green", "under", "table", "garden", "music", "paper"]


def labelled(spark, documents, column):
    """Made-up texts: those with the label hold one of a few invented words (or are shouted)."""
    rng, rows, labels = random.Random(6), [], []
    for k in range(400):
        words, label = [rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(60)], int(rng.random() < 0.3)
        if label and column == "toxic":
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["zorgnak", "zorgnaks", "blurfitz"])
        rows.append((k, " ".join(words) if column == "toxic" or label else " ".join(w.upper() + "!!" for w in words)))
        labels.append((k, label))
    return documents([*rows, (1000, None), (1001, "")]), spark.createDataFrame(labels, f"doc_id bigint, {column} int"), dict(labels)


def check_held_out(found, labels, folds, fold):
    assert len(found) == len(labels) + 2 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    out = [r for r in found if r.held_out and r.doc_id in labels]
    assert {r.doc_id for r in out} == {k for k in labels if zlib.crc32(str(k).encode()) % folds == fold}
    assert np.mean([r.predicted == labels[r.doc_id] for r in out]) > 0.95


def test_toxicity_of_held_out_rows(spark, documents):
    docs, frame, labels = labelled(spark, documents, "toxic")
    check_held_out(toxicity.toxicity(docs, frame).collect(), labels, 5, 0)
    assert {r.score for r in toxicity.toxicity(docs, frame.where("toxic = 0")).collect()} == {0.0}


def test_likelihood_of_a_text_equals_a_plain_kneser_ney_model():
    """Each probability from its definition, over invented words."""
    classes = [Counter({"stone": 3, "river": 2, "store": 1}), Counter({"zorg": 4, "stone": 1, "zorgs": 1})]
    grams = lambda w, n: [("^" * (toxicity.ORDER - 1) + w + "$")[k + toxicity.ORDER - n : k + toxicity.ORDER] for k in range(len(w) + 1)]
    distinct = lambda n: {g for words in classes for w in words for g in grams(w, n)}
    counts = [Counter(), Counter()]
    for label, words in enumerate(classes):
        for w, n in words.items():
            for g in grams(w, toxicity.ORDER):
                counts[label][g] += n

    def interpolated(g, table, below):
        after = {h: n for h, n in table.items() if h[:-1] == g[:-1]}
        if not after:
            return below
        return (max(after.get(g, 0) - toxicity.DISCOUNT, 0) + toxicity.DISCOUNT * len(after) * below) / sum(after.values())

    def shared(g):
        if not g:
            return 1 / toxicity.LETTERS
        return interpolated(g, Counter(h[1:] for h in distinct(len(g) + 1)), shared(g[1:]))

    names = sorted(counts[0].keys() | counts[1].keys())
    evidence = toxicity.Evidence(*toxicity.log_ratios(names, [counts[1][g] for g in names], [counts[0][g] for g in names]))
    for text in ["stone", "Zorg the stones, zorg", "storm river"]:
        words = re.findall(r"\w+", text.lower())
        ratio = {w: sum(math.log(interpolated(g, counts[1], shared(g[1:])) / interpolated(g, counts[0], shared(g[1:]))) for g in grams(w, toxicity.ORDER)) for w in words}
        whole, worst = evidence.text(text.encode())
        assert math.isclose(whole, sum(ratio[w] for w in words) / sum(len(w) + 1 for w in words), abs_tol=1e-12)
        assert math.isclose(worst, sum(sorted([*(ratio[w] / (len(w) + 1) for w in set(words)), 0, 0])[-2:]) / 2, abs_tol=1e-12)
    assert evidence.text(b"") == (0.0, 0.0)


def test_toxicity_of_odd_rows(spark, documents, odd_rows):
    _, frame, _ = labelled(spark, documents, "toxic")
    assert toxicity.toxicity(documents(odd_rows), frame).count() == len(odd_rows)
    assert toxicity.toxicity(documents([]), frame).count() == 0


def test_quality_of_held_out_rows(spark, documents):
    docs, frame, labels = labelled(spark, documents, "quality")
    check_held_out(quality.quality(docs, frame).collect(), labels, 3, 1)
    assert all(r.predicted for r in quality.quality(docs, frame.limit(0)).collect())


def plain_spans(text):
    """The base rules with Python's own matcher."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]
    luhn = lambda d: sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, valid in rules for m in re.finditer(pattern, text) if valid(m[0])]


def test_base_spans_equal_a_plain_scanner(documents, odd_rows):
    rng = random.Random(7)  # the numbers and addresses are made up
    parts = ["a.b@c.de", "é x@y", "@", ".", "1.2.3.4", "300.1.1.1.5", "0010.2.3.4", "4111 1111 1111 1111", "4111111111111112", "+1 (017) 555-7713", "+49", "-", " ", "日", "12", "x_1", "(", "\n"]
    texts = [*("".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(300)), *(t for _, t in odd_rows)]
    found = {r.doc_id: r for r in personal_data.personal_data_digests(documents(list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        spans, r = plain_spans(text or ""), found[k]
        listed = [f"{kind}:{a}:{b}" for kind, a, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone"))
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_further_spans(documents):
    # The numbers are published examples, the token is made up.
    texts = ["cards 4111111111111111 5500000000000004 end", "my iban is GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", "secret = 0a1b2c3d4e5f6a7b8c9d0e1f2a3b", "call 017 555 7713 now", "code 017 555 7713 now"]
    found = [r.spans for r in personal_data.personal_data_digests(documents(list(enumerate(texts)))).orderBy("doc_id").collect()]
    assert found == ["card:6:22,card:23:39", "iban:11:38", "", "token:9:37", "phone:5:17", ""]


def test_context_reaches_over_other_matches_and_tokens_may_be_long(documents):
    token = "a1B2" * 300  # made up
    texts = ["phone: 017 555 7713, 018 555 7714", f"secret {token}"]
    found = [r.spans for r in personal_data.personal_data_digests(documents(list(enumerate(texts)))).orderBy("doc_id").collect()]
    assert found == ["phone:7:19,phone:21:33", f"token:7:{7 + len(token)}"]


def test_tables_of_figures_take_time_in_proportion(documents):
    """Made-up figures, and more addresses than are listed in one block."""
    text = "".join(f"{k} 12 34.5, " for k in range(60_000)) + "".join(f"u{k}@x.org " for k in range(1_000))
    began = time.monotonic()
    row = personal_data.personal_data_digests(documents([(1, text)])).first()
    assert time.monotonic() - began < 60
    spans = [f"{kind}:{a}:{b}" for kind, a, b in plain_spans(text)]
    assert row.n_email == 1_000 and row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_language_model_equals_plain_counting(documents):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(WORDS[: rng.randint(2, 12)]) for _ in range(rng.randint(0, 40))) for _ in range(120)] + [None, "Unheard words of"]
    rows = [*enumerate(texts), (3, texts[3])]
    found = katz.score_texts(documents(rows)).collect()
    assert sorted(r.doc_id for r in found) == sorted(k for k, _ in rows)
    trained = lambda k: zlib.crc32(str(k).encode()) % 10 != 0
    tokens = lambda t: [*(t or "").lower().split(), "</s>"]
    pairs = Counter(p for k, t in rows if trained(k) for p in zip(["<s>", *tokens(t)], tokens(t)))
    words = Counter()
    for (_, w), n in pairs.items():
        words[w] += n
    total, kinds = sum(words.values()), len(words)

    def kept(counts):
        share, absolute = katz.discounts(Counter(counts.values()))
        return {k: c * share[c] if c in share else c - absolute for k, c in counts.items()}

    single = {w: c / total for w, c in kept(words).items()}
    double, context = kept(pairs), Counter()
    for (v, _), n in pairs.items():
        context[v] += n
    unknown = 1 - sum(single.values())

    def probability(v, w):
        if (v, w) in double:
            return double[v, w] / context[v]
        after = [x for u, x in pairs if u == v]
        weight = (1 - sum(double[v, x] for x in after) / context[v]) / (1 - sum(single[x] for x in after)) if after else 1
        return weight * single.get(w, unknown)

    for v in ["<s>", "river", "unheard"]:
        assert math.isclose(sum(probability(v, w) for w in [*words, "?"]), 1, rel_tol=1e-9)
    for r in found:
        own = tokens(dict(rows)[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(own), sum(w in words for w in own), total, not trained(r.doc_id))
        assert math.isclose(r.base_score, sum(math.log10((words[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(probability(v, w)) for v, w in zip(["<s>", *own], own)), rel_tol=1e-9)


def test_language_model_of_odd_rows(documents, odd_rows):
    assert sorted(str(r.doc_id) for r in katz.score_texts(documents(odd_rows)).collect()) == sorted(str(k) for k, _ in odd_rows)
    assert katz.score_texts(documents([])).count() == 0


def test_slab_needs_few_bytes_per_token():
    words = random.Random(4).choices([f"w{k}".encode() for k in range(100)], k=500_000)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([b" ".join(words)]), pa.array([True])], names=["doc_id", "text", "learn"])
    row = next(katz.numbered([batch])).to_pylist()[0]
    tracemalloc.start()
    slab = katz.Slab(row["learn"], row["tokens"], row["hashes"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(slab.tokens) == len(words) + 1 and peak < 60 * len(words)
