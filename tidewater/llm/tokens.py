"""Token ids from the ``tokenizers`` library inside Spark tasks."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidewater.llm.common import split_words

END_OF_DOCUMENT = 2
MEMORY = 1_000_000       # pieces of words whose ids a worker remembers
FEW = 8                  # new pieces that the library may as well prepare itself
GAP = b"\xFF" * 4        # stands between the ids of two words
TEXTS = 2000             # texts to encode at once

# How many vocabularies prepare a text for their merges: in lower case, then letters, single digits and signs apart.  The library
# takes longer for that than for the merges, so plain words are cut here.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
BY_KIND = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
PIECE = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\xFF]+|[0-9]|[^ a-z0-9\x80-\xFF]+| ")
NOT_PLAIN = r"[^ -~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]"      # all but ASCII and the letters of Latin-1
# the character that stands for each byte in a vocabulary; a space stays, for it parts the pieces
BYTE_LEVEL = "".join(chr(b + 162 if 127 <= b <= 160 else 323 if b == 173 else b) for b in range(256))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver, so that executors need no copy of it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordEncoder:
    """Encodes whole texts, each distinct word once, and remembers the ids of pieces of words.

    Words can be encoded one by one only where the vocabulary drops white space, which is tried out
    first; with other vocabularies every text is encoded in one piece.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = one(" one\n\ttwo  3 ") == one("one") + one("two") + one("3")
        self.known: dict[bytes, bytes] = {b" ": GAP}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.sizes[i] = len(token.removesuffix(suffix))
        parts = json.loads(file)
        self.merges = None       # applies merges to pieces that are cut already
        if self.by_word and (parts["normalizer"], parts["pre_tokenizer"]) == (LOWER_CASE, BY_KIND):
            self.merges = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": None, "truncation": None, "padding": None}))
            special = (f"(?i:{re.escape(t['content'])})" for t in parts["added_tokens"])
            self.not_plain = re.compile("|".join([NOT_PLAIN, *special]))

    def _recall(self, wanted: list[bytes], learn: Callable[[list[bytes]], Iterable[bytes]]) -> bytes:
        """The remembered ids of pieces or words in a row, after learning those that are new."""
        new = list(set(wanted).difference(self.known))
        if len(self.known) + len(new) > MEMORY:
            self.known = {b" ": GAP}
            new = list(set(wanted).difference(self.known))
        if new:
            self.known.update(zip(new, learn(new)))
        return b"".join(map(self.known.__getitem__, wanted))

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that merges never cross, encoded in one call.

        A byte-level token stands for as many bytes as it has characters, so the sizes of pieces tell where each one's ids end.
        """
        if len(pieces) <= FEW:
            return self._encode_whole(pieces)
        text = codecs.charmap_decode(b" ".join(pieces), "strict", BYTE_LEVEL)[0]
        ids = np.array(self.merges.encode_batch_fast([text.split(" ")], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
        last = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(list(map(len, pieces))))
        found, ends = ids.tobytes(), (4 * last + 4).tolist()
        return [found[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_whole(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _word_ids(self, joined: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words with a space between them, and where each word's ids begin and end."""
        if self.merges is None:
            words = joined.split(b" ")
            return _parted(self._recall([x for w in words for x in (w, b" ")], self._encode_whole))
        text, others = joined.decode(), []
        if found := [m.start() for m in self.not_plain.finditer(text)]:
            spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32)
            words, numbers = joined.split(b" "), np.unique(np.searchsorted(spaces, found))
            for i in numbers.tolist():
                others += [words[i], b" "]
                words[i] = b""
            text = b" ".join(words).decode()
        ids, bounds = _parted(self._recall(PIECE.findall(text.lower().encode() + b" "), self._merge))
        if others:
            more, places = _parted(self._recall(others, self._encode_whole))
            bounds[numbers] = places + len(ids)
            ids = np.concatenate([ids, more])
        return ids, bounds

    def encode_all(self, found: pa.Array, end: int = END_OF_DOCUMENT) -> list[bytes]:
        """Ids of each text and the end id, as little-endian unsigned 32-bit integers."""
        last = np.uint32(end).tobytes()
        if not self.by_word:
            return [ids + last for ids in self._encode_whole(found.cast(pa.binary()).to_pylist())]
        joined, numbers, sizes = split_words(found)
        ids, bounds = self._word_ids(joined)
        begin, length = bounds[numbers, 0], bounds[numbers, 1] - bounds[numbers, 0]
        after = np.concatenate(([0], np.cumsum(length)))
        row = ids[np.repeat(begin - after[:-1], length) + np.arange(after[-1])].tobytes()
        ends = (4 * after[np.cumsum(sizes)]).tolist()
        return [row[a:b] + last for a, b in zip([0, *ends], ends)]

    def encode(self, text: bytes, end: int = END_OF_DOCUMENT) -> bytes:
        """The same for one UTF-8 text."""
        return self.encode_all(pa.array([text], pa.binary()), end)[0]


def _parted(found: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several words with a gap after each, and where each word's ids begin and end."""
    ids = np.frombuffer(found, "<u4")
    ends = np.flatnonzero(ids == 0xFFFFFFFF)
    return ids, np.column_stack([np.concatenate(([0], ends[:-1] + 1)), ends])


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(file: str) -> WordEncoder:
    """The encoder of a vocabulary, built once in each Python worker."""
    if hash(file) not in _ENCODERS:
        _ENCODERS[hash(file)] = WordEncoder(file)
    return _ENCODERS[hash(file)]
