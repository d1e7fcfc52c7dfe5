"""Token counts of texts under a byte-level BPE vocabulary, with the merges done in numpy.

Distinct pre-tokens are held as one flat array of symbols with the sequence each belongs to.
Every step finds each sequence's lowest-rank adjacent pair and merges it in all sequences at
once; when no sequence has a pair left, the surviving symbols are counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tideline.llm.chunks import Memo, slices

#: How the vocabulary's texts are split before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in such vocabularies: the byte's own
    where it prints, else the next free one from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class RankMerger:
    """Merge table of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.special = tuple(t["content"] for t in spec.get("added_tokens", []))
        self._byte_id = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self._width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self._width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._split = regex.compile(PRE_TOKEN)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pairs that start at the given places; a place without one gets the highest number."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] * self._width + symbols[after]
        spot = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        pair = (self._keys[spot] == key) & (owner[at] == owner[after]) & (at < after)
        return np.where(pair, self._ranks[spot], len(self._made))

    def survivors(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Symbols left of each pre-token once no pair can be merged."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        symbols = self._byte_id[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        owner = np.repeat(np.arange(len(pre_tokens)), lengths)
        counts = np.zeros(len(pre_tokens), np.int64)
        rank = self._rank(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[first, len(symbols)])
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == len(self._made)
            counts[owner[first[done]]] = sizes[done]
            live = np.repeat(~done, sizes)
            spots = np.flatnonzero(live & (rank == np.repeat(lowest, sizes)))
            # In a run such as "aaaa" every symbol starts the pair: take every other one from the left.
            begins = np.r_[True, (np.diff(spots) > 1) | (owner[spots[1:]] != owner[spots[:-1]])][: len(spots)]
            run_start = np.maximum.accumulate(np.where(begins, np.arange(len(spots)), 0))
            spots = spots[(np.arange(len(spots)) - run_start) % 2 == 0]
            symbols[spots] = self._made[rank[spots]]
            live[spots + 1] = False
            symbols, owner, rank, spots = symbols[live], owner[live], rank[live], (np.cumsum(live) - 1)[spots]
            touched = np.zeros(len(symbols), bool)
            touched[spots] = touched[np.maximum(spots - 1, 0)] = True
            changed = np.flatnonzero(touched)
            rank[changed] = self._rank(symbols, owner, changed)
        return counts

    def count(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk. Added tokens inside a text count as one each."""
        owners, pre_tokens, counts = [], [], np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            parts = self._cut.split(chunk) if any(s in chunk for s in self.special) else [chunk]
            for k, part in enumerate(parts):
                if k % 2:
                    counts[i] += 1
                    continue
                found = self._split.findall(part)
                pre_tokens += found
                owners += [i] * len(found)
        if pre_tokens:
            distinct = {t: k for k, t in enumerate(dict.fromkeys(pre_tokens))}
            sizes = self.survivors([t.encode() for t in distinct])
            np.add.at(counts, owners, sizes[np.fromiter(map(distinct.__getitem__, pre_tokens), np.int64, len(pre_tokens))])
        return counts.tolist()


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the token count of each row's whole text; a null text counts as empty.

    The vocabulary is a byte-level BPE file in JSON, found under the same path on every
    machine. A column called ``name`` is replaced.
    """
    kept = docs.drop(name)
    schema = StructType([*kept.schema, StructField(name, LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = RankMerger(vocabulary_path)
        memo = Memo(merger.count, merger.special)
        for batch in slices(batches, text):
            counts = list(map(sum, memo.of(batch.column(text).to_pylist())))
            yield batch.append_column(name, pa.array(counts, pa.int64()))

    return kept.mapInArrow(run, schema)
