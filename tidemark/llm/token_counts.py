"""Token counts of documents under a unigram model, with scores shared along a trie.

The best segmentation of a pre-token is the one whose tokens are likeliest in
total. Dynamic programming finds it: the score of a prefix is the best score of a
shorter prefix plus the token between them. Pre-tokens with a common beginning
have the same scores there, so distinct pre-tokens go into a trie in which every
node holds the score of the path to it, worked out once. The node where a
pre-token ends holds its token count.

Vocabulary files state ranks, not probabilities, so a token of rank r is taken to
have a probability in proportion to 1 / (r + 1). Costs are whole numbers: equal
segmentations tie exactly, and the one with fewer tokens wins.

A NULL or empty text has no tokens. Repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import math
import os
from functools import lru_cache
from itertools import batched

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.texts import PRETOKEN, map_texts

# Nodes a Python worker's trie may hold before it starts afresh.
NODES = 1_000_000
# Pre-tokens longer than this (bytes) are scored on their own, outside the trie.
LONG = 512
AT_ONCE = 1 << 18
TOKEN_BITS = 40
TOKEN_MASK = (1 << TOKEN_BITS) - 1


def ranks(path: str | None = None) -> bytes:
    """A vocabulary file with a base64 token and its rank per line."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class TokenTrie:
    """Counts the tokens of pre-tokens; what it learns of one serves all that share its beginning."""

    def __init__(self, vocabulary: bytes):
        lines = [line.split() for line in vocabulary.splitlines() if line]
        total = sum(1 / (int(r) + 1) for _, r in lines)
        # A score is one number: the cost in the upper bits, the number of tokens in the lower ones.
        self.cost = {base64.b64decode(t): (round(1e6 * math.log((int(r) + 1) * total)) << TOKEN_BITS) + 1 for t, r in lines}
        self.longest = max(map(len, self.cost))
        self.pieces = regex.compile(PRETOKEN)
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}  # by parent node and byte
        self.scores = [0]  # per node: the best segmentation of the path to it
        self.counts: dict[str, int] = {}  # the terminal nodes' counts by pre-token

    def extend(self, word: bytes, end: int, before: list[int]) -> int:
        """The score of ``word[:end]``, given those of the shorter prefixes (the last ones of ``before``)."""
        best, cost = -1, self.cost.get
        for size in range(1, min(self.longest, end) + 1):
            own = cost(word[end - size : end])
            if own is not None:
                total = before[-size] + own
                if best < 0 or total < best:
                    best = total
        return best

    def insert(self, piece: str) -> int:
        """The number of tokens of a pre-token, whose path enters the trie."""
        word, path = piece.encode(), [0]
        if len(word) > LONG:
            for end in range(1, len(word) + 1):
                path.append(self.extend(word, end, path))
                if len(path) > 2 * self.longest:
                    del path[: -self.longest]
            return path[-1] & TOKEN_MASK
        node, children, scores = 0, self.children, self.scores
        for end, byte in enumerate(word, 1):
            child = children.get(node << 8 | byte)
            if child is None:
                child = children[node << 8 | byte] = len(scores)
                scores.append(self.extend(word, end, path))
            node = child
            path.append(scores[node])
        return path[-1] & TOKEN_MASK

    def count(self, text: str) -> tuple[int, int]:
        """The number of pre-tokens and of tokens of a text."""
        pieces_seen = tokens = 0
        found = [self.pieces.findall(text)] if len(text) <= AT_ONCE else batched((m[0] for m in self.pieces.finditer(text)), AT_ONCE)
        for pieces in found:
            for piece in set(pieces).difference(self.counts):
                self.counts[piece] = self.insert(piece)
            pieces_seen += len(pieces)
            tokens += sum(map(self.counts.__getitem__, pieces))
            if len(self.scores) > NODES:
                self.clear()
        return pieces_seen, tokens


@lru_cache(maxsize=1)
def trie(vocabulary: bytes) -> TokenTrie:
    """One trie per Python worker, kept between tasks."""
    return TokenTrie(vocabulary)


def token_counts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Each document's ``n_pretokens`` and ``n_tokens``, counted over its whole text."""

    def start():
        t = trie(vocabulary)

        def work(texts):
            found = [t.count(text.decode("utf-8", "replace")) for text in texts]
            return [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)]

        return work

    return map_texts(docs, start, "n_pretokens bigint, n_tokens bigint")
