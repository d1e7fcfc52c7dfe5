"""Training sequences of power-of-two lengths that never cross a document.

A document of n tokens is cut into as many longest sequences as it fills and then into one
piece for each binary digit of the rest, longest first. Pieces of one length are numbered
side by side, so batches of equal length need no padding at all.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.chunks import slices
from tideline.llm.rank_merge_counts import PRE_TOKEN, byte_symbols
from tideline.llm.scratch import Scratch


#: White-space characters in a row that the fast pattern engine is still sure to take.
LONG_RUN = 100_000


def binary_lengths(n: int, longest: int) -> list[int]:
    """Lengths of the pieces of n tokens: ``longest`` as often as it fits, then falling powers of two."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


def encoder(tokenizer_path: str) -> Callable[[str], bytes]:
    """Gives a text's token ids as little-endian bytes, as the vocabulary file's own library does.

    The file's ranks run in tiktoken, which gives the same ids three times as fast. Its pattern
    engine overflows on very long runs of white space; texts that may hold one go to the library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    byte_of = {c: i for i, c in enumerate(byte_symbols())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("file", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)

    @cache
    def library() -> Tokenizer:
        return Tokenizer.from_file(tokenizer_path)

    def encode(text: str) -> bytes:
        if len(text) > LONG_RUN and re.search(rf"\s{{{LONG_RUN}}}", text):
            return np.array(library().encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        found = any(s in text for s in special)
        ids = encoding.encode(text, allowed_special="all") if found else encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    return encode


def cut(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of every document: doc_id, start, length, ids, doc_tokens, part and nth.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers. Each document
    is closed by ``end_id``, so a null or empty text gives one piece of one token. ``longest``
    is a power of two. The vocabulary is a byte-level BPE file of the tokenizers library,
    found under the same path on every machine. ``nth`` numbers the pieces of one length that
    task ``part`` made.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    schema = f"{doc_id} {docs.schema[doc_id].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, part int, nth long"
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        part, made = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, text):
            rows, starts, lengths, ids, totals, nth = [], [], [], [], [], []
            for row, value in enumerate(batch.column(text).to_pylist()):
                data = encode(value or "") + end
                start, n = 0, len(data) // 4
                for length in binary_lengths(n, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    ids.append(data[4 * start : 4 * (start + length)])
                    totals.append(n)
                    nth.append(made[length])
                    made[length] += 1
                    start += length
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(totals, pa.int64()), pa.array([part] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                names=[doc_id, "start", "length", "ids", "doc_tokens", "part", "nth"])

    return docs.select(doc_id, text).mapInArrow(run, schema)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id``, gapless from 0: longest pieces first and equal lengths side by side.

    Pieces stay where they are. Only their counts for each length and task are gathered, and
    these, eleven rows a task at the usual length, are what every task is sent.
    """
    made = Scratch(pieces.sparkSession, "packing").table(pieces)
    before = Window.orderBy(F.desc("length"), "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = made.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (made.join(F.broadcast(offsets), ["length", "part"]).withColumn("sequence_id", F.col("_before") + F.col("nth"))
            .drop("_before", "part", "nth"))
