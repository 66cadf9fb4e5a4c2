"""Byte-level BPE encoding and decoding with exact merges in linear time.

BPE applies merges in order of rank. The same tokens follow without merging:
walk the text, take the longest token that starts at each position (found by one
Aho-Corasick pass), and accept it if it is compatible with the token before it.
Two tokens are compatible if BPE, run over their joined bytes, would leave the
border between them alone; the merge table answers that by undoing merges on
both sides of the border. When no token fits, step back and try a shorter one.
Positions found to be dead ends are marked, so none is tried twice.

Decoding looks ids up in one byte string with an offset per token.

A NULL or empty text has no tokens. Repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.texts import PRETOKEN, map_texts

# Encoded pieces remembered by a Python worker; beyond this it starts afresh.
REMEMBERED = 400_000
# Pieces of a text that are held at once, and tokens decoded at once.
AT_ONCE = 1 << 18


def vocabulary(path: str | None = None) -> str:
    """The tokenizer description (a ``tokenizers`` JSON file of a byte-level BPE)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder of one vocabulary.

    Tokens are numbered by rank inside (bytes first, then merges in order), so
    that comparing numbers compares ranks; ``ids`` maps to the file's ids.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        byte_of = byte_characters()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        tokens = sorted(byte_of, key=byte_of.get)
        number = {t: i for i, t in enumerate(tokens)}
        self.halves = [(i, i) for i in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = number[left], number[right]
            self.merged[pair] = number.setdefault(left + right, len(tokens))
            if len(tokens) < len(number):
                tokens.append(left + right)
                self.halves.append(pair)
        self.ids = [vocab[t].to_bytes(4, "little") for t in tokens]
        raw = [as_bytes(t).decode("latin-1") for t in tokens]
        self.lengths = [len(r) for r in raw]
        self.matcher = ahocorasick.Automaton()
        for i, r in enumerate(raw):
            self.matcher.add_word(r, i)
        self.matcher.make_automaton()
        at = {r: i for i, r in enumerate(raw)}
        # The longest token that is a proper prefix of each token, or -1.
        self.shorter = [next((at[r[:k]] for k in range(len(r) - 1, 0, -1) if r[:k] in at), -1) for r in raw]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.pieces = regex.compile(PRETOKEN)
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.known: dict[str, bytes] = {}
        self.borders: dict[tuple[int, int], bool] = {}  # pairs of tokens found compatible or not
        bytes_of = {vocab[t]: as_bytes(t) for t in tokens} | {i: t.encode() for t, i in self.special.items()}
        parts = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.blob = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE keeps the border between two tokens: no merge across it comes first."""
        limit = len(self.halves)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            # Undo the later of the two merges that made these tokens.
            undo_left = left > right
            for _ in range(2):
                if undo_left:
                    half = self.halves[left][1]
                    if half != left:
                        limit, left = left, half
                        break
                else:
                    half = self.halves[right][0]
                    if half != right:
                        limit, right = right + 1, half
                        break
                undo_left = not undo_left
            else:
                return True

    def merge(self, piece: str) -> bytes:
        """The ids of one piece as little-endian 32-bit integers."""
        raw = piece.encode().decode("latin-1")
        size, lengths, shorter, borders = len(raw), self.lengths, self.shorter, self.borders
        longest = [0] * size
        for end, token in self.matcher.iter(raw):
            longest[end + 1 - lengths[token]] = token
        out, at, dead, last = [], 0, set(), -1
        token = longest[0]
        while True:
            end = at + lengths[token]
            if end not in dead:
                fits = last < 0 or borders.get((last, token))
                if fits is None:
                    fits = borders[last, token] = self.compatible(last, token)
                if fits:
                    out.append(token)
                    if end == size:
                        return b"".join([self.ids[t] for t in out])
                    at, last, token = end, token, longest[end]
                    continue
            token = shorter[token]
            if token < 0:
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
                last = out[-1] if out else -1

    def plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        known, out = self.known, []
        found = [self.pieces.findall(text)] if len(text) <= AT_ONCE else batched((m[0] for m in self.pieces.finditer(text)), AT_ONCE)
        for pieces in found:
            for piece in set(pieces).difference(known):
                known[piece] = self.merge(piece)
            out.append(b"".join([known[p] for p in pieces]))
            if len(known) > REMEMBERED:
                known.clear()
                self.borders.clear()
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers; special tokens in it keep their own ids."""
        if not self.specials or not self.specials.search(text):
            return self.plain(text)
        out, at = [], 0
        for m in self.specials.finditer(text):
            out += [self.plain(text[at : m.start()]), self.special[m[0]].to_bytes(4, "little")]
            at = m.end()
        return b"".join([*out, self.plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become U+FFFD."""
        numbers, out = np.frombuffer(ids, "<u4").astype(np.int64), []
        for k in range(0, len(numbers), AT_ONCE):
            part = numbers[k : k + AT_ONCE]
            sizes = self.sizes[part]
            ends = np.cumsum(sizes)
            out.append(self.blob[np.repeat(self.offsets[part] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(description: str) -> Codec:
    """One codec per Python worker, kept between tasks."""
    return Codec(description)


def encode_documents(docs: DataFrame, description: str) -> DataFrame:
    """Each document's token ids: ``doc_id``, ``ids`` (array of int) and the ``decoded`` text."""

    def start():
        c = codec(description)

        def work(texts):
            ids = [c.encode(t.decode("utf-8", "replace")) for t in texts]
            offsets = np.concatenate(([0], np.cumsum([len(i) // 4 for i in ids]))).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
            return [pa.ListArray.from_arrays(pa.array(offsets), values), pa.array([c.decode(i) for i in ids], pa.string())]

        return work

    return map_texts(docs, start, "ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, description: str) -> DataFrame:
    """Each document's token count and the SHA-256 of its ids and of the text decoded from them."""

    def start():
        c = codec(description)

        def work(texts):
            counts, encoded, decoded = [], [], []
            for t in texts:
                ids = c.encode(t.decode("utf-8", "replace"))
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(c.decode(ids).encode()).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

        return work

    return map_texts(docs, start, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
