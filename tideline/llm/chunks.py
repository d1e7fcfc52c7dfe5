"""Texts cut where a byte-level BPE vocabulary of the "space joins the next word" kind always cuts.

Such a tokenizer never joins symbols across a space that follows another character, so a
text can be encoded chunk by chunk, and a corpus has far fewer distinct chunks than chunks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: A space inside or at the end of a run of white space: there the tokenizer looks at the whole run.
_RUN = re.compile(r"\s \s|\s \Z")
#: Pieces kept between texts; beyond it the store is emptied, which costs only time.
KEPT = 400_000


def chunks_of(text: str, special: tuple[str, ...]) -> list[str]:
    """Keys of the chunks whose encodings, joined, are the text's (see ``chunk``).

    A text that can't be cut safely is one chunk.
    """
    if _RUN.search(text) or any(s in text for s in special):
        return [" " + text]
    keys = text.split(" ")
    keys[0] = " " + keys[0]
    return keys


def chunk(key: str) -> str:
    """The text of a key. Nearly all chunks begin with a space, so keys leave it out, and only
    the first chunk of a text, which has none, is marked by one."""
    return key[1:] if key[:1] == " " else " " + key


class Memo:
    """Values of chunks, worked out for all unseen chunks of many texts at once by ``work``."""

    def __init__(self, work: Callable[[list[str]], list], special: tuple[str, ...]):
        self._known: dict = {}
        self._work, self._special = work, special

    def of(self, texts: list[str | None]) -> Iterator[Iterator]:
        """For each text the values of its chunks, in order; a null text is an empty one."""
        cut = [chunks_of(t or "", self._special) for t in texts]
        if len(self._known) > KEPT:
            self._known = {}
        distinct = set().union(*cut)
        unseen = list(distinct.difference(self._known))
        known = self._known
        known.update(zip(unseen, self._work(list(map(chunk, unseen))), strict=True))
        for chunks in cut:
            yield map(known.__getitem__, chunks)
        for long in [x for x in unseen if len(x) > 200]:
            del known[long]


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text at most; a longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > most_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)
