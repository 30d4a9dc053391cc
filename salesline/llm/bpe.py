"""Byte-level BPE encoding by backtracking over longest matches, and decoding by an offset table.

A split pattern cuts a text into words. Within a word the encoder takes the longest token that
starts at the current byte and may follow the token before it. Two tokens may stand side by side
if merging their joint bytes would leave the seam between them alone; a table keeps the answer
for each pair. When nothing fits, the encoder takes back its last token and tries a shorter one.
Every byte position is given up at most once, so the work grows with the length of the word, and
the tokens are those that merging by rank gives.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesline.llm.common import WordCache, map_batches
from salesline.sources.tables import read_table

_SPACE = r"\t-\r \x85\xa0  -     　"
#: How the tokenizer splits a text into words; white space as Unicode defines it.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: White space after a space, or a space that ends the text: only there can a word hold more than the space it starts with.
_WIDE_SPACE = re.compile(r" (?:\s|\Z)")
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return letters


class BpeDecoder:
    """Decoder of one tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        self._read(json.loads(definition))

    def _read(self, spec: dict) -> None:
        letters = _byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for t, i in vocabulary.items():
            self.bytes_of[i] = bytes(letters[c] for c in t)
        for t, i in self.added.items():
            self.bytes_of[i] = t.encode()

        lengths = np.array([len(b) for b in self.bytes_of], np.int64)
        self.lengths, self.offsets = lengths, np.concatenate([[0], np.cumsum(lengths)[:-1]])
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return ""
        at = np.repeat(self.offsets[ids] - (ends - lengths), lengths) + np.arange(ends[-1])
        return self.all_bytes[at].tobytes().decode("utf-8", "replace")


class BpeCodec(BpeDecoder):
    """Encoder and decoder of one tokenizer file (its JSON text)."""

    def _read(self, spec: dict) -> None:
        super()._read(spec)
        letters = _byte_letters()
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.id_of = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()}

        self.rank = {i: -1 for i in self.id_of.values()}  # single bytes are there from the start
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged.setdefault(pair, rank)
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = pair, rank
        self.pairs: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int | None] = {}
        self._find_tokens()

        self.words = WordCache(lambda w: array("i", self.encode_word(w.encode())).tobytes())
        self.after_space = WordCache(lambda w: b"".join(map(self.words.__getitem__, SPLIT.findall(" " + w))))

    def _find_tokens(self) -> None:
        """Put every token that its own bytes merge into in the automaton."""
        self.automaton, self.reachable = ahocorasick.Automaton(), set()
        for token in sorted(self.rank, key=self.rank.get):
            parts = self.parts.get(token)
            if parts is None and len(self.bytes_of[token]) > 1:
                continue
            if parts is None or self.reachable.issuperset(parts) and self._seam_holds(*parts, self.rank[token]):
                self.reachable.add(token)
                self.automaton.add_word(self.bytes_of[token].decode("latin-1"), token)
        self.automaton.make_automaton()

    def _seam_holds(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge of a rank below ``until`` crosses the seam between two tokens.

        Goes back in time: the tokens that touch the seam are undone one by one, the later made
        first. Two that touch it together would merge if their pair's rank comes up before either
        joins its other neighbour. Of equal ranks, the merge further left comes first.
        """
        left_ends = right_ends = until
        while True:
            rank = self.merged.get((left, right), _NEVER)
            if rank < left_ends and rank <= right_ends and rank < until:
                return False
            if left not in self.parts and right not in self.parts:
                return True
            if self.rank[left] > self.rank[right]:
                left_ends, left = self.rank[left], self.parts[left][1]
            else:
                right_ends, right = self.rank[right], self.parts[right][0]

    def compatible(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            known = self._seam_holds(left, right)
            if len(self.pairs) < 2_000_000:
                self.pairs[left, right] = known
        return known

    def next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            data = self.bytes_of[token]
            self.shorter[token] = next((t for n in range(len(data) - 1, 0, -1)
                                        if (t := self.id_of.get(data[:n])) in self.reachable), None)
        return self.shorter[token]

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word of the split pattern."""
        whole = self.id_of.get(word)
        if whole in self.reachable:
            return [whole]
        letters, matches = word.decode("latin-1"), self.automaton.iter_long
        out: list[int] = []
        starts = [0]
        given_up, pairs, bytes_of = set(), self.pairs, self.bytes_of
        at, last, size = 0, None, len(word)
        token = next(matches(letters))[1]
        while at < size:
            while token is not None:
                after = at + len(bytes_of[token])
                if after not in given_up:
                    fits = last is None or pairs.get((last, token))
                    if fits or fits is None and self.compatible(last, token):
                        break
                token = self.next_shorter(token)
            if token is None:
                given_up.add(at)
                starts.pop()
                token, at = self.next_shorter(out.pop()), starts[-1]
                last = out[-1] if out else None
            else:
                out.append(token)
                starts.append(after)
                at, last = after, token
                if at < size:
                    token = next(matches(letters, at))[1]
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; added tokens that stand in it count as themselves."""
        if self.special and any(t in text for t in self.added):
            pieces = [np.array([self.added[x]], np.int32) if x in self.added else self._encode_plain(x)
                      for x in self.special.split(text) if x]
            return np.concatenate(pieces)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> np.ndarray:
        if _WIDE_SPACE.search(text):
            return np.frombuffer(b"".join(map(self.words.__getitem__, SPLIT.findall(text))), np.int32)
        first, *rest = text.split(" ")
        head = map(self.words.__getitem__, SPLIT.findall(first))
        return np.frombuffer(b"".join([*head, *map(self.after_space.__getitem__, rest)]), np.int32)


def tokenizer_text(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The definition of a byte-level BPE tokenizer, from ``folder`` or else ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, definition: str) -> DataFrame:
    """doc_id and token ids of every whole text; a null or empty text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encoder():
        # Made for each task: an idle worker would keep it, with all its words, while other steps need the memory.
        codec = BpeCodec(shared.value)

        def run(batch):
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return {"doc_id": batch.column("doc_id"),
                    "ids": pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))}
        return run

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), encoder,
                       "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, definition: str) -> DataFrame:
    """doc_id, token ids and their text; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def decoder():
        codec = BpeDecoder(shared.value)

        def run(batch):
            ids = batch.column("ids")
            texts = [codec.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in ids]
            return {"doc_id": batch.column("doc_id"), "ids": ids, "text": texts}
        return run

    return map_batches(tokens.select("doc_id", "ids"), decoder, "doc_id bigint, ids array<int>, text string")


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the text decoded from them."""
    definition = tokenizer_text(folder=tokenizer_folder)
    coded = decode(encode(read_table(spark, folder, "documents"), definition), definition)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
