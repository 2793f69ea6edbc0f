"""Byte-pair encoding and decoding of texts.

Each distinct piece of text is a doubly linked list of symbols.  A priority
queue holds the merges that its neighbours allow, by rank; the best one is
applied and the new neighbours are queued.  Entries whose symbols have changed
meanwhile are stale and skipped.  Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from stresspanel.llm.pieces import PieceTable, read_model, special_tokens
from stresspanel.llm.spans import kept_for_run, map_texts, text_slices


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take the code points from 256 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in shown else next(spare)) for byte in range(256)]


class BytePairCoder:
    """Encodes pieces to token ids and decodes ids to bytes, from a tokenizer file's vocabulary and merges."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["model"]["vocab"]
        alphabet = byte_alphabet()
        value = {symbol: byte for byte, symbol in enumerate(alphabet)}
        self.first = [vocabulary[symbol] for symbol in alphabet]
        self.width = max(vocabulary.values()) + 1
        # Left and right symbol, as one number, to (rank, merged symbol).
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left] * self.width + vocabulary[right]] = (rank, vocabulary[left + right])
        self.special = special_tokens(model)
        self.strings = {token: bytes(value[c] for c in string) for string, token in vocabulary.items()
                        if string not in self.special}
        self.strings |= {token: string.encode() for string, token in self.special.items()}

    def encode_piece(self, piece: bytes) -> list[int]:
        symbols = [self.first[byte] for byte in piece]
        size, width, merges = len(symbols), self.width, self.merges
        queue = []
        for at in range(size - 1):
            if found := merges.get(symbols[at] * width + symbols[at + 1]):
                queue.append((found[0], at, found[1]))
        if not queue:
            return symbols
        heapify(queue)
        following, previous = list(range(1, size + 1)), list(range(-1, size - 1))
        while queue:
            rank, at, merged = heappop(queue)
            right = following[at]
            if symbols[at] < 0 or right >= size:
                continue
            found = merges.get(symbols[at] * width + symbols[right])
            if found is None or found[0] != rank:
                continue  # stale: one of the two symbols has been merged since
            symbols[at], symbols[right] = merged, -1
            following[at] = after = following[right]
            if after < size:
                previous[after] = at
                if found := merges.get(merged * width + symbols[after]):
                    heappush(queue, (found[0], at, found[1]))
            before = previous[at]
            if before >= 0 and (found := merges.get(symbols[before] * width + merged)):
                heappush(queue, (found[0], before, found[1]))
        return [symbol for symbol in symbols if symbol >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [self.encode_piece(piece.encode()) for piece in pieces]

    def decode(self, ids: list[int]) -> str:
        """Text of a series of tokens; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@kept_for_run(2)
def _coder(text: str, _digest: str) -> tuple[BytePairCoder, PieceTable]:
    coder = BytePairCoder(json.loads(text))
    return coder, PieceTable(coder.encode_pieces, coder.special)


def coder_of(text: str) -> tuple[BytePairCoder, PieceTable]:
    """This worker's coder and piece table for a tokenizer file's text."""
    return _coder(text, hashlib.sha256(text.encode()).hexdigest())


def encode_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: (id, ``ids`` array of int).

    A null text counts as empty and has no ids; other columns are dropped.
    Runs where the rows lie, without a shuffle.
    """
    model = read_model(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = coder_of(model)
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                texts = [x or "" for x in batch.column(1).slice(start, stop - start).to_pylist()]
                rows, first = table.rows_of(texts)
                ids = table.tokens(rows)
                ends = table.size[rows].cumsum()
                offsets = [int(ends[k - 1]) if k else 0 for k in first.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype("int32")))],
                    ["key", "ids"])

    return map_texts(documents, id_column, text_column, encode, "ids array<int>")


def round_trip(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of each text's tokens and of the text that they decode to.

    Columns: id, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256`` (UTF-8 of the decoded text).  A null text counts as empty.
    Only digests leave a task, so the ids of a long corpus needn't be kept.
    """
    model = read_model(tokenizer_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, table = coder_of(model)
        decimal: list[bytes] = []  # by piece: its ids, each after a comma
        decoded: list[bytes] = []
        known = None
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                rows, first = table.rows_of([x or "" for x in batch.column(1).slice(start, stop - start).to_pylist()])
                if known is not table.pieces:
                    known, decimal, decoded = table.pieces, [], []
                for row in range(len(decimal), len(table.size)):
                    ids = table.ids[table.offset[row]:table.offset[row] + table.size[row]].tolist()
                    decimal.append(("," + ",".join(map(str, ids))).encode())
                    decoded.append(b"".join(map(coder.strings.__getitem__, ids)))
                counts, hashes, texts = [], [], []
                listed, bounds = rows.tolist(), first.tolist()
                for a, b in zip(bounds, bounds[1:], strict=False):
                    own = listed[a:b]
                    counts.append(int(table.size[rows[a:b]].sum()))
                    hashes.append(hashlib.sha256(b"".join(map(decimal.__getitem__, own))[1:]).hexdigest())
                    text = b"".join(map(decoded.__getitem__, own)).decode("utf-8", "replace")
                    texts.append(hashlib.sha256(text.encode()).hexdigest())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(texts, pa.string())],
                                                 ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_texts(documents, id_column, text_column, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
