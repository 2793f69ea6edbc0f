"""Token counts of whole texts, long ones by overlapping chunks.

A chunk that starts inside a piece of text is cut differently at first than the
whole text would be.  The cut depends only on what follows, so as soon as two
neighbouring chunks share a piece boundary they agree from there on: this is
where they are spliced.  A chunk's last few characters don't count as proof,
since the pattern could not look beyond its end.  If an overlap holds no common
boundary (a very long word), the left chunk is encoded again with a wider one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stresspanel.llm.pieces import PieceTable, library_table, read_model
from stresspanel.llm.spans import map_texts, text_slices

# The pattern looks at most this far behind the end of a piece ('re, 've, 'll).
LOOK_AHEAD = 3


class Chunk(NamedTuple):
    """Piece boundaries of ``text[begin:end]`` in the text, and tokens before each."""

    begin: int
    end: int
    starts: np.ndarray
    before: np.ndarray

    def tokens(self, start: int, stop: int | None = None) -> int:
        """Tokens of the pieces from boundary ``start`` to boundary ``stop`` or the end."""
        first = np.searchsorted(self.starts, start)
        last = len(self.starts) if stop is None else np.searchsorted(self.starts, stop)
        return int(self.before[last] - self.before[first])


def encode_chunk(table: PieceTable, text: str, begin: int, end: int) -> Chunk:
    table.make_room()
    rows, starts, _ = table.look_up([text[begin:end]])
    return Chunk(begin, min(end, len(text)), starts + begin, np.concatenate([[0], np.cumsum(table.size[rows])]))


def count_long_text(table: PieceTable, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text`` from chunks of ``chunk`` characters and an overlap that grows where needed."""
    margin = max([LOOK_AHEAD, *map(len, table.special)])
    left, position, total, wider = encode_chunk(table, text, 0, chunk + overlap), 0, 0, overlap
    begin = chunk
    right = None
    while left.end < len(text):
        if right is None:
            right = encode_chunk(table, text, begin, begin + chunk + overlap)
        proven = min(left.end, right.end if right.end < len(text) else left.end) - margin
        common = np.intersect1d(left.starts[(left.starts >= max(begin, position)) & (left.starts <= proven)], right.starts, assume_unique=True)
        if len(common):
            total += left.tokens(position, common[0])
            left, right, position, begin, wider = right, None, int(common[0]), begin + chunk, overlap
            continue
        if left.end >= right.end:  # the right chunk lies within the left one and gave no boundary
            right, begin = None, begin + chunk
        wider *= 2
        left = encode_chunk(table, text, position, left.end + wider)
    return total + left.tokens(position)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512, chunk: int = 32_768, overlap: int = 256,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size of every whole text: (id, ``n_bytes``, ``n_tokens``, ``over_limit``).

    Counts are those of the tokenizers library without added special tokens;
    ``over_limit`` is ``n_tokens > limit``.  A null or empty text has 0 bytes and
    0 tokens.  Runs where the rows lie, without a shuffle; texts longer than
    ``chunk + overlap`` characters are encoded in chunks.
    """
    if chunk <= overlap or overlap < 1:
        raise ValueError("chunks must be longer than their overlap, which is at least 1")
    model = read_model(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = library_table(model)
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                column = batch.column(1).slice(start, stop - start)
                texts = [x or "" for x in column.to_pylist()]
                long = {k for k, x in enumerate(texts) if len(x) > chunk + overlap}
                rows, first = table.rows_of(["" if k in long else x for k, x in enumerate(texts)])
                counts = np.diff(np.concatenate([[0], np.cumsum(table.size[rows])])[first])
                for k in long:
                    counts[k] = count_long_text(table, texts[k], chunk, overlap)
                sizes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), sizes, pa.array(counts, pa.int64()), pa.array(counts > limit)],
                                                 ["key", "n_bytes", "n_tokens", "over_limit"])

    return map_texts(documents, id_column, text_column, count, "n_bytes long, n_tokens long, over_limit boolean")
