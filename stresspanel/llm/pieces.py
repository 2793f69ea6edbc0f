"""Byte-level BPE tokens of whole batches of text.

The text is cut into pieces (words with their leading space, numbers, runs of
other characters, white space) exactly as the tokenizer's pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`` cuts it, but
with array operations.  Tokens never cross pieces, so each distinct piece is
encoded once and then looked up.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

from stresspanel.llm.spans import kept_for_run, span_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
# Unicode white space.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SAFE_CUT = re.compile(r"(?<=[^\s]) (?=[^\s])")
SLOT_BITS = 22
MAX_PIECES = 1_500_000
LONG_TEXT = 1 << 21
GROUP_TEXT = 1 << 18


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point, as the tokenizers library sees it: its Unicode tables may be newer than Python's.

    In a text of all characters but white space, in order, pieces end where the class changes.
    Planes from the fourth on hold no letters or numbers.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    table = np.full(0x110000, OTHER, np.uint8)
    table[SPACES] = SPACE
    codes = np.flatnonzero(table[:0x40000] == OTHER)
    codes = codes[(codes < 0xD800) | (codes > 0xDFFF)]  # no surrogates
    for _, (start, end) in cut(codes.astype("<u4").tobytes().decode("utf-32-le")):
        first = chr(codes[start])
        table[codes[start:end]] = LETTER if len(cut("a" + first)) == 1 else NUMBER if len(cut("1" + first)) == 1 else OTHER
    return table


def piece_starts(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the pieces of a batch start.

    ``edges`` holds the start of each text and, last, the end of the batch; no
    piece crosses an edge and the pattern sees nothing beyond one.
    """
    kind = _classes()[codes]
    size = len(codes)
    begin, end = np.zeros(size, bool), np.zeros(size, bool)
    begin[edges[edges < size]] = True
    last = edges[1:] - 1
    end[last[last >= 0]] = True
    space = kind == SPACE
    start = begin.copy()
    changed = kind[1:] != kind[:-1]
    # The last white space before other text stands alone or, if it is a blank, joins that text.
    start[:-1] |= space[:-1] & ~space[1:] & ~end[:-1]
    start[1:] |= changed & (codes[:-1] != 0x20)
    start[1:] |= changed & space[1:]
    marks = np.flatnonzero((codes == 0x27) & start & ~end)
    if len(marks):
        following = codes[marks + 1]
        second = codes[np.minimum(marks + 2, size - 1)]
        room = (marks + 2 < size) & ~end[np.minimum(marks + 1, size - 1)]
        short = np.isin(following, [ord(c) for c in "stmd"])
        long = room & (((following == ord("r")) & (second == ord("e"))) | ((following == ord("v")) & (second == ord("e")))
                       | ((following == ord("l")) & (second == ord("l"))))
        for chosen, length in ((short, 2), (long, 3)):
            at = marks[chosen]
            start[at + 1] = False
            after = at + length
            start[after[after < size]] = True
    return np.flatnonzero(start)


class PieceTable:
    """Tokens of every piece met so far; a bounded cache in front of ``encode``.

    ``encode`` turns a list of distinct pieces into their token ids.  ``special``
    maps strings that the tokenizer treats as one token, wherever they stand.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], special: dict[str, int]) -> None:
        self.encode, self.special = encode, special
        self.pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._reset()

    def _reset(self) -> None:
        self.keys, self.rows = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self.pieces: list[str] = []
        self.size = np.zeros(0, np.int64)
        self.offset = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _add(self, pieces: list[str]) -> np.ndarray:
        base = len(self.size)
        found = [[self.special[p]] if p in self.special else None for p in pieces] if self.special else [None] * len(pieces)
        plain = iter(self.encode([p for p, known in zip(pieces, found, strict=True) if known is None]))
        found = [next(plain) if known is None else known for known in found]
        size = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((token for tokens in found for token in tokens), np.uint32, int(size.sum()))
        self.pieces += pieces
        self.offset = np.concatenate([self.offset, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, flat])
        return np.arange(base, base + len(pieces), dtype=np.int32)

    def rows_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Row of each piece of ``texts``, and the number of pieces before each text.

        Rows hold until the next call, which empties the table if it is full.
        A text too long for one batch is looked up in parts.
        """
        self.make_room()
        if len(texts) == 1 and len(texts[0]) > LONG_TEXT:
            rows = np.concatenate([self.look_up([part])[0] for part in safe_parts(texts[0])])
            return rows, np.array([0, len(rows)])
        # Looking up takes some 100 bytes for each character, so texts go in small groups.
        found, first, done = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for start, stop in text_groups(texts):
            rows, _, before = self.look_up(texts[start:stop])
            found.append(rows)
            first.append(before[1:] + done)
            done += len(rows)
        return np.concatenate(found), np.concatenate(first)

    def make_room(self) -> None:
        """Empty the table if it is full; rows found before are void then."""
        if len(self.size) > MAX_PIECES:
            self._reset()

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of each piece of ``texts``, its start (code points in the batch), and the pieces before each text."""
        parts, owners = [], []
        for number, text in enumerate(texts):
            cut = [x for x in self.pattern.split(text) if x] if self.pattern and self.pattern.search(text) else [text]
            parts += cut
            owners += [number] * len(cut)
        whole = "".join(parts)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))]).astype(np.int64)
        starts = piece_starts(codes, edges) if len(codes) else np.empty(0, np.int64)
        if self.pattern:
            inside = np.zeros(len(codes) + 1, np.int64)
            for k, part in enumerate(parts):
                if part in self.special:
                    inside[edges[k] + 1:edges[k + 1]] = 1
            starts = starts[inside[starts] == 0]
        ends = np.append(starts[1:], len(codes))
        keys = span_hashes(codes, starts, ends)
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        rows = self.rows[slot]
        missing = np.flatnonzero(self.keys[slot] != keys)
        if len(missing):
            fresh, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[first]
            added = self._add([whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            rows[missing] = added[inverse]
            place = (fresh >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            self.keys[place], self.rows[place] = fresh, added
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))]).astype(np.int64)
        return rows, starts, np.searchsorted(starts, bounds)

    def tokens(self, rows: np.ndarray) -> np.ndarray:
        """Token ids of a series of pieces, one after the other."""
        size = self.size[rows]
        ends = np.cumsum(size)
        if not len(ends):
            return np.empty(0, np.uint32)
        return self.ids[np.repeat(self.offset[rows] - ends + size, size) + np.arange(ends[-1])]


def text_groups(texts: list[str], limit: int = GROUP_TEXT) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``limit`` characters in all; a longer text stands alone."""
    start, total = 0, 0
    for number, text in enumerate(texts):
        if number > start and total + len(text) > limit:
            yield start, number
            start, total = number, 0
        total += len(text)
    if texts:
        yield start, len(texts)


def safe_parts(text: str, limit: int = LONG_TEXT) -> Iterator[str]:
    """Parts of a long text whose pieces are those of the whole: cut before single blanks between other characters."""
    start = 0
    while len(text) - start > limit and (cut := SAFE_CUT.search(text, start + limit)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@kept_for_run(4)
def _library_table(model: str, digest: str) -> PieceTable:
    from tokenizers import Tokenizer

    # A task has one core; each further thread of the library would hold memory of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceTable(lambda pieces: [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)],
                      special_tokens(json.loads(model)))


def special_tokens(model: dict) -> dict[str, int]:
    return {x["content"]: x["id"] for x in model.get("added_tokens", [])}


def check_byte_level(model: dict) -> None:
    """Refuse tokenizers whose pieces this module doesn't know."""
    kind = model.get("pre_tokenizer") or {}
    odd = [x["content"] for x in model.get("added_tokens", []) if x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"]]
    if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or model.get("normalizer") or odd:
        raise ValueError("a byte-level BPE tokenizer without prefix space, normaliser or stripping special tokens is needed")


def read_model(path: str) -> str:
    """The text of a tokenizer file; it travels with the job, so workers need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    check_byte_level(json.loads(text))
    return text


def library_table(model: str) -> PieceTable:
    """This worker's piece table, filled by the tokenizers library."""
    return _library_table(model, hashlib.sha256(model.encode()).hexdigest())
