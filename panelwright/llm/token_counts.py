"""Count tokens of documents, and keep the counts current under edits.

A text is cut into segments between words. A segment tree over them holds the
characters and tokens of every subtree. An edit re-encodes only the segments it
touches, with their neighbours where it comes near their border, and updates the
sums above them; the rest of the text is not read by the tokenizer again.

A tree is stored as two arrays in heap order: entry 1 is the sum of the whole
text, and the children of entry k are 2k and 2k + 1. Null is an empty text with 0
tokens. Edits are applied in order, each to the text the one before left; positions
beyond the end mean the end, and null edits change nothing.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelwright.config import ship_package

# Least characters of a segment.
SEGMENT_CHARS = 512
# How the vocabulary splits text before encoding: contractions, words, numbers,
# other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[str, object] = {}


class Vocabulary:
    """A byte-pair vocabulary file (token in base64 and rank per line), read once
    on the driver and sent to the tasks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.name = hashlib.sha1(self.content).hexdigest()

    def count(self, text: str) -> int:
        if self.name not in _encoders:
            import tiktoken

            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.content.splitlines())}
            _encoders[self.name] = tiktoken.Encoding(self.name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return len(_encoders[self.name].encode_ordinary(text))


def segments(text: str) -> list[int]:
    """Ends of the segments. Each lies between a letter and a blank that starts
    the next word, where the tokenizer always splits."""
    ends, at = [], SEGMENT_CHARS
    while at < len(text) - 1:
        at = text.find(" ", at, len(text) - 1)
        if at < 0:
            break
        if text[at - 1].isalpha() and text[at + 1].isalpha():
            ends.append(at)
            at += SEGMENT_CHARS
        else:
            at += 1
    return [*ends, len(text)]


def _sums(leaves: np.ndarray) -> np.ndarray:
    width = 1 << max(0, int(len(leaves) - 1).bit_length())
    tree = np.zeros(2 * width, np.int64)
    tree[width:width + len(leaves)] = leaves
    while width > 1:
        tree[width // 2:width] = tree[width:2 * width:2] + tree[width + 1:2 * width:2]
        width //= 2
    return tree


class TokenTree:
    """The segment tree of one text."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, vocabulary: Vocabulary) -> TokenTree:
        ends = segments(text)
        starts = [0, *ends[:-1]]
        return cls(_sums(np.diff([0, *ends])),
                   _sums(np.array([vocabulary.count(text[a:b]) for a, b in zip(starts, ends)])))

    def _find(self, at: int) -> tuple[int, int]:
        """Entry of the segment that holds a character, and the segment's start."""
        entry, start = 1, 0
        while entry < len(self.chars) // 2:
            entry *= 2
            if at >= start + self.chars[entry] and self.chars[entry + 1]:
                start += int(self.chars[entry])
                entry += 1
        return entry, start

    def _set(self, entry: int, chars: int, tokens: int) -> None:
        chars, tokens = chars - self.chars[entry], tokens - self.tokens[entry]
        while entry:
            self.chars[entry] += chars
            self.tokens[entry] += tokens
            entry //= 2

    def replace(self, text: str, start: int, stop: int, new: str, vocabulary: Vocabulary) -> tuple[str, int]:
        """Replace ``text[start:stop]``; the new text and how many characters
        were encoded for it."""
        start = min(max(start, 0), len(text))
        stop = min(max(stop, start), len(text))
        # A split is settled by the two characters on each side of it.
        first, region_start = self._find(max(start - 2, 0))
        last, last_start = self._find(min(stop + 2, max(len(text) - 1, 0)))
        region_stop = last_start + int(self.chars[last])
        region = text[region_start:start] + new + text[stop:region_stop]
        for entry in range(first + 1, last + 1):
            self._set(entry, 0, 0)
        self._set(first, len(region), vocabulary.count(region))
        return text[:region_start] + region + text[region_stop:], len(region)


_TREE = "char_tree array<long>, token_tree array<long>"


def _lists(trees: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in trees])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *trees])))


def with_token_trees(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the columns char_tree, token_tree and n_tokens of ``text``."""
    ship_package(docs.sparkSession)
    docs = docs.drop("char_tree", "token_tree", "n_tokens")
    names = docs.columns

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [TokenTree.of(text.as_py() or "", vocabulary) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _lists([t.chars for t in trees]), _lists([t.tokens for t in trees]),
                 pa.array([int(t.tokens[1]) for t in trees], pa.int64())],
                [*names, "char_tree", "token_tree", "n_tokens"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(build, f"{fields}, {_TREE}, n_tokens long")


def apply_edits(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` from ``with_token_trees`` after the edits in their column
    ``edits`` (array of start, stop, replacement, in characters): text, trees and
    n_tokens are updated, and ``encoded_chars`` tells how much was encoded."""
    ship_package(docs.sparkSession)
    changed = ["text", "char_tree", "token_tree", "n_tokens", "edits"]
    kept = [c for c in docs.columns if c not in changed]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, trees, encoded = [], [], []
            for row in range(batch.num_rows):
                text, chars, tokens, edits = (batch.column(c)[row].as_py() for c in changed if c != "n_tokens")
                tree, text = TokenTree(np.array(chars), np.array(tokens)), text or ""
                encoded.append(0)
                for change in edits or []:
                    if change and change["start"] is not None:
                        stop = change["start"] if change["stop"] is None else change["stop"]
                        text, n = tree.replace(text, change["start"], stop, change["replacement"] or "", vocabulary)
                        encoded[-1] += n
                texts.append(text)
                trees.append(tree)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string()),
                 _lists([t.chars for t in trees]), _lists([t.tokens for t in trees]),
                 pa.array([int(t.tokens[1]) for t in trees], pa.int64()), pa.array(encoded, pa.int64())],
                [*kept, "text", "char_tree", "token_tree", "n_tokens", "encoded_chars"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*kept).schema)
    return docs.mapInArrow(edit, f"{fields}text string, {_TREE}, n_tokens long, encoded_chars long")
