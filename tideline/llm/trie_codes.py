"""Compression of vectors to short codes: each part of a vector becomes an entry of a small codebook.

Components are whole numbers, so equal beginnings of parts are common. Parts are kept sorted
with their counts, which makes them a trie: a node is a beginning that several parts share,
and the distances of its components to all codebook entries are summed once for all of them.
The trie is walked depth first; each leaf takes its nearest entry and adds its count and its
weighted components to it.

Tries are built for one block of vectors at a time, where the vectors lie. Between rounds of
training only sums for each entry leave a task, so nothing is shuffled but those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.scratch import Scratch
from tideline.llm.vectors import matrix, whole_vectors

#: Vectors whose parts make one set of tries.
BLOCK = 65_536
#: Scaled components are held within this bound, so that no sum of squared distances passes 64 bits.
LARGEST = 1 << 24


@dataclass(frozen=True)
class Codebooks:
    """Entries of each part position, as whole numbers: position x entry x component.

    ``dimension`` is the length of the vectors; the last position is filled up with zeros
    where the positions don't share it out evenly.
    """

    entries: np.ndarray
    dimension: int

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and place, in decimal and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the nearest entry, squared distance) of each part; ties go to the lower index.

    Equal beginnings of neighbouring rows are worked out once, so parts should be sorted; any
    order gives right results.
    """
    width = parts.shape[1]
    choice, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    todo = [(0, len(parts), 0, np.zeros(len(entries), np.int64))] if len(parts) else []
    while todo:
        low, high, depth, shared = todo.pop()
        if depth == width:
            choice[low:high], distance[low:high] = shared.argmin(), shared.min()
            continue
        column = parts[low:high, depth]
        starts = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        ends = np.append(starts[1:], high - low)
        children = shared + (column[starts, None] - entries[:, depth]) ** 2
        alone = ends - starts == 1
        # A child with one leaf has no beginning left to share: such leaves are finished together.
        rows, total = low + starts[alone], children[alone]
        for k in range(depth + 1, width):
            total += (parts[rows, k, None] - entries[:, k]) ** 2
        choice[rows], distance[rows] = total.argmin(axis=1), total.min(axis=1)
        todo += [(low + starts[i], low + ends[i], depth + 1, children[i]) for i in np.flatnonzero(~alone)[::-1]]
    return choice, distance


def _cut(vectors: np.ndarray, positions: int) -> np.ndarray:
    """Vectors cut to position x vector x component."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % positions)))
    return padded.reshape(len(vectors), positions, -1).transpose(1, 0, 2)


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct parts in lexicographic order, each row's place among them, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.diff(np.append(np.flatnonzero(new), len(parts)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= BLOCK:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _sorted_parts(vectors: DataFrame, positions: int) -> DataFrame:
    """(position, part, n): each block's distinct parts in order, with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for position, parts in enumerate(_cut(matrix(block.column("vector")), positions)):
                values, _, counts = _distinct(parts)
                lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), position, np.int32)), lists, pa.array(counts)],
                                                 names=["position", "part", "n"])

    return vectors.select("vector").mapInArrow(run, "position int, part array<int>, n long")


def _sums(parts: DataFrame, entries: np.ndarray) -> DataFrame:
    """(position, entry, n, totals): how many parts chose each entry, and the sums of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(entries.shape[:2], np.int64), np.zeros(entries.shape, np.int64)
        for batch in batches:
            position, n, values = batch.column("position").to_numpy(), batch.column("n").to_numpy(), matrix(batch.column("part"))
            for p in np.unique(position):
                at = position == p
                choice, _ = nearest(values[at], entries[p])
                np.add.at(counts[p], choice, n[at])
                np.add.at(totals[p], choice, values[at] * n[at, None])
        p, k = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(p), pa.array(k), pa.array(counts[p, k]), pa.array(list(totals[p, k]), pa.list_(pa.int64()))],
                                         names=["position", "entry", "n", "totals"])

    each = parts.mapInArrow(run, "position long, entry long, n long, totals array<long>")
    # Exact beyond 64 bits, however many vectors there are.
    wide = [F.sum(F.col("totals")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(entries.shape[2])]
    return each.groupBy("position", "entry").agg(F.sum("n").alias("n"), *wide)


def train(vectors: DataFrame, vec_id: str, positions: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks for a table of whole-number vectors (see ``whole_vectors``); None for an empty table.

    They start as the parts of the vectors with the smallest ids. Each round gives every part
    to its nearest entry and moves each entry to the mean of its parts, rounded down; entries
    that no part chose stay.
    """
    first = [r["vector"] for r in vectors.select("vector", F.col(vec_id).alias("_id")).orderBy("_id", "vector").limit(entries).collect()]
    if not first:
        return None
    books = _cut(np.array(first, np.int64), positions).copy()
    scratch = Scratch(vectors.sparkSession, "vector-parts")
    parts = scratch.table(_sorted_parts(vectors, positions))
    for _ in range(rounds):
        moved = books.copy()
        for row in _sums(parts, books).collect():
            moved[row["position"], row["entry"]] = [int(row[f"t{i}"]) // row["n"] for i in range(books.shape[2])]
        books = moved
    scratch.drop(parts)
    return Codebooks(books, len(first[0]))


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code``, the chosen entries as two hex digits for each position, and
    ``error``, the sum of their squared distances, in place of ``vector`` and any columns of those names."""
    kept = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    fields = [vectors.schema[c] for c in kept]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "code string", "error long"])
    digits = np.array([f"{i:02x}" for i in range(books.entries.shape[1])], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            code, error = np.full(batch.num_rows, "", dtype=object), np.zeros(batch.num_rows, np.int64)
            for parts, entries in zip(_cut(matrix(batch.column("vector")), len(books.entries)), books.entries, strict=True):
                values, place, _ = _distinct(parts)
                choice, distance = nearest(values, entries)
                code, error = code + digits[choice[place]], error + distance[place]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(code, pa.string()), pa.array(error)], names=[*kept, "code", "error"])

    return vectors.select(*kept, "vector").mapInArrow(run, schema)


def decode(code: str, books: Codebooks) -> list[int]:
    """The whole-number vector that a code stands for."""
    chosen = [books.entries[p, int(code[2 * p:2 * p + 2], 16)] for p in range(len(books.entries))]
    return np.concatenate(chosen)[:books.dimension].tolist()


def compress(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 4096,
             positions: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """One row for each usable vector: vec_id, code, error, label_error and codebooks_sha256.

    ``label_error`` is the error summed over all vectors of the same label; those without one
    count as one label. See ``whole_vectors`` for the rows that go. An empty table gives none.
    At most 256 ``entries`` fit a code. Rows that repeat a vec_id stay separate.
    """
    scratch = Scratch(df.sparkSession, "vector-codes")
    slim = df.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("_vector"))
    vectors = scratch.table(whole_vectors(slim, F.col("_vector"), scale, LARGEST).drop("_vector"))
    books = train(vectors, "vec_id", positions, entries, rounds)
    if books is None:
        return vectors.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("long").alias(c) for c in ("error", "label_error")),
                              F.lit("").alias("codebooks_sha256"))
    coded = scratch.table(encode(vectors, books))
    sums = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
