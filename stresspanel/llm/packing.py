"""Packing of documents into training sequences of a fixed length.

Documents keep their order.  A dynamic programme chooses where to cut the row
of tokens: the cost of a sequence is its padding, plus a penalty if its end
cuts a document, which is lower at the end of a sentence.  The best
predecessor of a cut is the least ``cost + position`` among the cuts within one
sequence length before it, which a monotone queue gives in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stresspanel.llm.pieces import PieceTable, library_table, read_model
from stresspanel.llm.spans import map_texts, text_slices

# Penalties in tokens of padding.
SENTENCE_CUT, INNER_CUT = 2, 8
# Inside long sentences a cut is possible after every so many tokens.
GRAIN = 16
# Bits that number the sequences of one task.
TASK_BITS = 33


def best_cuts(positions: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Cuts of least cost among ``positions`` (ascending, from 0 to the end), no two further apart than ``length``.

    A sequence of a power of two tokens isn't padded.  The halves and quarters
    of ``length`` are tried everywhere, smaller powers for the last sequence.
    """
    places, costs = positions.tolist(), penalties.tolist()
    last = len(places) - 1
    powers = [1 << k for k in range(length.bit_length()) if 1 << k < length]
    exact = []
    for width in powers[-2:]:
        at = np.searchsorted(positions, positions - width)
        exact.append(np.where(positions[at] == positions - width, at, -1).tolist())
    total, source = [0] * (last + 1), [0] * (last + 1)
    queue = deque([(0, 0, 0)])  # (cost + position, position, cut), costs ascending
    for j in range(1, last + 1):
        place = places[j]
        while queue[0][1] < place - length:
            queue.popleft()
        cost, _, best = queue[0]
        cost += length - place
        for width in exact:
            i = width[j]
            if i >= 0 and total[i] < cost:
                cost, best = total[i], i
        if j == last:
            for width in powers:
                i = int(np.searchsorted(positions, place - width))
                if place >= width and places[i] == place - width and total[i] < cost:
                    cost, best = total[i], i
        total[j] = cost = cost + costs[j]
        source[j] = best
        key = cost + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, j))
    cuts = [last]
    while cuts[-1]:
        cuts.append(source[cuts[-1]])
    return [places[k] for k in reversed(cuts)]


def possible_cuts(ends: np.ndarray, sentences: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, and the penalty of each.

    ``ends`` are the ends of documents, ``sentences`` those of sentences.
    """
    size = int(ends[-1])
    penalty = np.full(size + 1, -1, np.int16)
    penalty[::GRAIN] = INNER_CUT
    penalty[max(0, size - length):] = INNER_CUT
    penalty[sentences] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[0] = 0
    positions = np.flatnonzero(penalty >= 0)
    return positions, penalty[positions]


class SentenceEnds:
    """Which pieces of a table end a sentence if white space follows, and which start with white space."""

    def __init__(self) -> None:
        self.pieces: list[str] | None = None

    def of(self, table: PieceTable, rows: np.ndarray) -> np.ndarray:
        """Numbers of the pieces, among ``rows``, that end a sentence."""
        if self.pieces is not table.pieces:
            self.pieces, self.stop, self.blank = table.pieces, np.zeros(0, bool), np.zeros(0, bool)
        fresh = table.pieces[len(self.stop):]
        self.stop = np.concatenate([self.stop, np.fromiter((x[-1] in ".!?…。！？\n" for x in fresh), bool, len(fresh))])
        self.blank = np.concatenate([self.blank, np.fromiter((x[0].isspace() for x in fresh), bool, len(fresh))])
        return np.flatnonzero(self.stop[rows[:-1]] & self.blank[rows[1:]])


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = 1024, end_token: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut and pack all texts into sequences of at most ``length`` tokens.

    A document is the tokens of its text, then ``end_token``; a null or empty
    text is that token alone.  One row per piece of a document: id, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` (its
    place in the sequence) and, with ``with_ids``, ``ids``.  Every token lies in one
    piece; the pieces of a sequence follow each other without a gap.

    Each task packs the rows that it reads, in their order and in blocks of
    some megabytes, so there is no shuffle and memory doesn't grow with the
    table.  Sequence ids are unique, but not consecutive across tasks.
    """
    if length < 2:
        raise ValueError("sequences need at least two tokens")
    model = read_model(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sentences = library_table(model), SentenceEnds()
        sequence = TaskContext.get().partitionId() << TASK_BITS
        for batch in batches:
            for start, stop in text_slices(batch.column(1), limit=1 << 21):
                keys = batch.column(0).slice(start, stop - start)
                rows, first = table.rows_of([x or "" for x in batch.column(1).slice(start, stop - start).to_pylist()])
                before = np.concatenate([[0], np.cumsum(table.size[rows])])
                marks = sentences.of(table, rows)
                ends = before[first[1:]] + np.arange(1, len(first))
                ids = np.full(int(ends[-1]), end_token, "<u4")
                text = np.ones(len(ids), bool)
                text[ends - 1] = False
                ids[text] = table.tokens(rows)
                # A sentence's end moves by the end tokens of the documents before it.
                marks = before[marks + 1] + np.searchsorted(first[1:], marks, side="right")
                cuts = np.array(best_cuts(*possible_cuts(ends, marks, length), length))
                edges = np.union1d(cuts, ends)
                begin, end = np.concatenate([[0], edges[edges > 0][:-1]]), edges[edges > 0]
                document = np.searchsorted(ends, begin, side="right")
                own = np.searchsorted(cuts, begin, side="right") - 1
                head = np.concatenate([[0], ends[:-1]])
                data = memoryview(ids.tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                columns = [keys.take(pa.array(document)), begin - head[document], end - begin, sums, (ends - head)[document], sequence + own, begin - cuts[own]]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, end[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                sequence += len(cuts) - 1
                yield pa.RecordBatch.from_arrays([columns[0], *(pa.array(x, pa.int64()) for x in columns[1:7]), *columns[7:]],
                                                 ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids])

    return map_texts(documents, id_column, text_column, pack,
                     "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids)
