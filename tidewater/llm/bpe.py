"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens, and its paths are exactly the token sequences that the merges produce.
It starts with one state and an arc for every byte.  Each merge ``a b -> c``, in order, adds a gadget:

* the state behind ``a`` loses its arc ``b``, because that pair is now always merged;
* every state with an arc ``a`` gets an arc ``c``;
* the state behind ``c`` starts as a copy of the state behind ``b``.

States are copied on demand: a state keeps the arcs it lost and remembers what it was copied from,
and when.  A word is encoded by following the arcs that spell it.  There is exactly one such path, so
a dead end is never visited twice.  Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.common import documents, texts

#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MEMORY = 1_000_000       # words whose ids a worker remembers, and half as many arcs


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes take the letters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Encoder and decoder of one byte-level vocabulary, built from its ``tokenizers`` JSON text."""

    def __init__(self, file: str):
        content = json.loads(file)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocabulary = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.label = {i: spell(t) for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        self.token = {spell(t): i for t, i in vocabulary.items()}
        self.next, self.read = self._spellings()
        self.shorter = {i: self._longest_prefix(t) for t, i in self.token.items()}
        self.made = dict.fromkeys(vocabulary.values(), 0)      # number of the merge that made a token, 0 for bytes
        self.parts: dict[int, tuple[int, int]] = {}
        self.lost: dict[tuple[int, int], int] = {}             # arcs that states lost, with the merge that took them
        for number, (a, b) in enumerate(content["model"]["merges"], 1):
            self._add_gadget(number, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self.arcs: dict[int, bool] = {}                        # by state << 20 | token
        self.known: dict[str, bytes] = {}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _add_gadget(self, number: int, a: int, b: int, c: int) -> None:
        self.lost[a, b] = number
        self.parts[c] = (a, b)
        self.made[c] = number

    def arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, the token read last."""
        found = self.arcs.get(state << 20 | token)
        if found is None:
            u, v, until, found = state, token, len(self.lost) + 1, True
            while found:
                if self.lost.get((u, v), until) < until:
                    found = False
                elif self.made[u] > self.made[v]:      # u's state was copied from its last part, before that merge
                    until, u = self.made[u], self.parts[u][1]
                elif self.made[v]:                     # v's arcs were copied from its first part, after that merge
                    until, v = self.made[v] + 1, self.parts[v][0]
                else:
                    break
            if len(self.arcs) >= MEMORY // 2:
                self.arcs.clear()
            self.arcs[state << 20 | token] = found
        return found

    def _spellings(self) -> tuple[dict[int, int], dict[int, int]]:
        """Transitions (256 * node + byte to node) that spell the tokens, and the token read at a node."""
        step: dict[int, int] = {}
        read = {}
        for token, i in self.token.items():
            node = 0
            for byte in token:
                node = step.setdefault(256 * node + byte, len(step) + 1)
            read[node] = i
        return step, read

    def _longest_prefix(self, token: bytes) -> int | None:
        """The longest token that ``token`` starts with, itself excepted."""
        return next((self.token[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.token), None)

    def _longest_token(self, word: bytes, at: int) -> int:
        step, read, node, found = self.next, self.read, 0, -1
        for byte in word[at:]:
            node = step.get(256 * node + byte)
            if node is None:
                break
            found = read.get(node, found)
        return found

    def path(self, word: bytes) -> list[int]:
        """The tokens on the one path that spells ``word``: long arcs first, back from dead ends."""
        tokens: list[int] = []
        at, end, dead, arcs, label = 0, len(word), set(), self.arcs, self.label
        token = self._longest_token(word, 0)
        while at < end:
            while token is not None:
                if not (dead and at + len(label[token]) in dead):
                    if not tokens or arcs.get(tokens[-1] << 20 | token) or self.arc(tokens[-1], token):
                        break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = tokens.pop()
                at -= len(label[token])
                token = self.shorter[token]
            else:
                tokens.append(token)
                at += len(label[token])
                if at < end:
                    token = self._longest_token(word, at)
        return tokens

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        out, known = [], self.known
        for piece in self.cut_special.split(text) if self.cut_special else [text]:
            if piece in self.special:
                out.append(np.uint32(self.special[piece]).tobytes())
                continue
            for word in SPLIT.findall(piece):
                ids = known.get(word)
                if ids is None:
                    if len(known) >= MEMORY:
                        known.clear()
                    ids = np.array(self.path(word.encode()), "<u4").tobytes()
                    if len(word) <= 64:
                        known[word] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.label.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


_AUTOMATA: dict[str, TokenAutomaton] = {}


def automaton(file: str) -> TokenAutomaton:
    """The automaton of a vocabulary, built once in each Python worker."""
    key = hashlib.sha256(file.encode()).hexdigest()
    if key not in _AUTOMATA:
        _AUTOMATA[key] = TokenAutomaton(file)
    return _AUTOMATA[key]


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text of every row.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` JSON file that the driver can read.  A null
    text has no ids, and repeated rows give repeated results.
    """
    with open(vocabulary, encoding="utf-8") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = automaton(file.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):    # keeps the ids of few texts in memory
                part = batch.slice(at, 500)
                ids = [tokens.encode(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()),
                                                  pa.array(map(tokens.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return texts(docs).mapInArrow(run, "doc_id long, ids binary, decoded string")


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(documents(spark, sf_dir), path).selectExpr(
        "doc_id", "cast(length(ids) / 4 as long) as n_tokens", "sha2(ids, 256) as ids_sha256",
        "sha2(cast(decoded as binary), 256) as decoded_sha256")
