"""BPE against the reference library, and token counts against plain dynamic programming."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import bpe, token_counts

PARTS = ["a", "b", "the", "in", " ", "  ", "\n", "é", "ß", "'s", "'", "1", "23", "<|endoftext|>", "!!", "###", "日", "\t", "aaaa", "ing", "ation", "\U0001f600"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_merges_and_decoding_equal_the_library(library):
    codec, rng = bpe.Codec(bpe.vocabulary()), random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(2000)]
    texts += ["".join(rng.choice("abcdehinorst") for _ in range(300)) for _ in range(100)] + [" " * 999, "a" * 999]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        encoded = codec.encode(text)
        assert np.frombuffer(encoded, "<u4").tolist() == ids
        assert codec.decode(encoded) == library.decode(ids, skip_special_tokens=False)


def test_digests_of_odd_rows(documents, odd_rows, library):
    found = bpe.encoding_digests(documents(odd_rows), bpe.vocabulary()).collect()
    expected = []
    for doc_id, text in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_trie_counts_equal_plain_dynamic_programming():
    trie, rng = token_counts.TokenTrie(token_counts.ranks()), random.Random(4)
    for _ in range(300):
        word = "".join(rng.choice("abcdehinorsté") for _ in range(rng.randint(1, 30)))
        raw, best = word.encode(), [0]
        for end in range(1, len(raw) + 1):
            best.append(min(best[k] + trie.cost[raw[k:end]] for k in range(end) if raw[k:end] in trie.cost))
        assert trie.insert(word) == best[-1] & token_counts.TOKEN_MASK
        assert trie.insert(word * 40) >= 1  # beyond the length that enters the trie


def test_token_counts_of_odd_rows(documents, odd_rows):
    found = token_counts.token_counts(documents(odd_rows), token_counts.ranks()).collect()
    assert len(found) == len(odd_rows)
    assert all((r.n_tokens == 0) == (r.n_pretokens == 0) for r in found)
    assert token_counts.token_counts(documents([]), token_counts.ranks()).count() == 0
