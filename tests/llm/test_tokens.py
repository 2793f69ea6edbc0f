"""Tokens, token counts and packing against the tokenizers library."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stresspanel.llm import bpe, packing, pieces, spans, token_counts
from stresspanel.llm.pieces import library_table, read_model, safe_parts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
BITS = ["a", "'s", "'", "'re", "'ll", "'v", " ", "  ", "\n", "\t", "1", "½", "é", "漢", "!", "<|endoftext|>", " ", "\x1c", "Ab", "_",
        "'t", "🙂", "́", "٣", "<|", "\r\n", "The quick", " brown.", "end. "]


def made_up_texts(count: int, longest: int) -> list[str]:
    chance = random.Random(7)
    return ["".join(chance.choice(BITS) for _ in range(chance.randint(0, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def rows():
    texts = [*made_up_texts(400, 30), "", None, "word " * 30_000, "x" * 3000, *made_up_texts(3, 4000)]
    return [(k, x, "extra") for k, x in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_merges_follow_the_library(library):
    coder, _ = bpe.coder_of(read_model(PATH))
    for text in made_up_texts(300, 12):
        for piece, _ in library.pre_tokenizer.pre_tokenize_str(text.replace("<|endoftext|>", "")):
            value = {symbol: byte for byte, symbol in enumerate(bpe.byte_alphabet())}
            raw = bytes(value[c] for c in piece)
            assert coder.encode_piece(raw) == [x.id for x in library.model.tokenize(piece)]


def test_encode_and_decode(documents, rows, library):
    texts = {k: x for k, x, _ in rows}
    coder, _ = bpe.coder_of(read_model(PATH))
    found = bpe.encode_documents(documents, PATH).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = ids_of(library, texts[row.doc_id])
        assert row.ids == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)
    for row in bpe.round_trip(documents, PATH).collect():
        ids = ids_of(library, texts[row.doc_id])
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("chunk, overlap", [(40, 5), (200, 16), (32_768, 256)])
def test_counts_do_not_depend_on_chunks(documents, rows, library, chunk, overlap):
    texts = {k: x or "" for k, x, _ in rows if chunk > 100 or len(x or "") < 20_000}
    chosen = documents.where(documents.doc_id.isin(list(texts)))
    for row in token_counts.count_tokens(chosen, PATH, 512, chunk, overlap).collect():
        count = len(ids_of(library, texts[row.doc_id]))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), count, count > 512)


def test_long_texts_are_cut_where_pieces_end(library):
    table = library_table(read_model(PATH))
    text = "".join(made_up_texts(5, 3000)).replace("<|endoftext|>", "")
    parts = list(safe_parts(text, 50))
    assert "".join(parts) == text and len(parts) > 5
    assert [x for part in parts for x in table.tokens(table.rows_of([part])[0]).tolist()] == ids_of(library, text)


def test_many_texts_are_looked_up_in_small_groups(library, monkeypatch):
    table, sizes = library_table(read_model(PATH)), []
    look_up = table.look_up
    monkeypatch.setattr(table, "look_up", lambda texts: sizes.append(sum(map(len, texts))) or look_up(texts))
    texts = ["", *made_up_texts(200, 3000), "", "", "x " * pieces.GROUP_TEXT, ""]
    rows, first = table.rows_of(texts)
    assert len(sizes) > 2 and sorted(sizes)[-2] <= pieces.GROUP_TEXT
    assert [table.tokens(rows[a:b]).tolist() for a, b in zip(first, first[1:])] == [ids_of(library, x) for x in texts]
    assert [x.tolist() for x in table.rows_of([])] == [[], [0]]


def test_packing_keeps_every_token_once(documents, rows, library):
    texts = {k: x for k, x, _ in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(documents, PATH, with_ids=True).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert set(pieces) == set(texts)
    for key, text in texts.items():
        ids, at = [*ids_of(library, text), 0], 0
        for row in sorted(pieces[key], key=lambda x: x.start):
            part = ids[at:at + row.length]
            assert (row.start, row.ids, row.doc_tokens) == (at, part, len(ids))
            assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            at += row.length
        assert at == len(ids)
    padding = total = 0
    for own in sequences.values():
        at = 0
        for row in sorted(own, key=lambda x: x.offset):
            assert row.offset == at
            at += row.length
        assert 0 < at <= 1024
        padding += 0 if at & (at - 1) == 0 else 1024 - at
        total += at
    assert padding <= 0.02 * total


def test_cuts_are_the_best(spark):
    chance = np.random.default_rng(5)
    for _ in range(60):
        size = int(chance.integers(1, 60))
        ends = np.unique(np.append(chance.integers(1, size + 1, 4), size))
        positions, penalties = packing.possible_cuts(ends, chance.integers(1, size + 1, 6), 16)
        best = {0: 0}
        for j, place in enumerate(positions.tolist()):
            if j:
                widths = {place - i: best[i] for i in best if place - i <= 16}
                best[place] = int(penalties[j]) + min(c + (0 if w in ((8, 4, 16) if place < size else (1, 2, 4, 8, 16)) else 16 - w) for w, c in widths.items())
        cuts = packing.best_cuts(positions, penalties, 16)
        price = dict(zip(positions.tolist(), penalties.tolist(), strict=True))
        cost = 0
        for a, b in zip(cuts, cuts[1:], strict=False):
            cost += price[b] + (0 if b - a in ((8, 4, 16) if b < size else (1, 2, 4, 8, 16)) else 16 - (b - a))
        assert (cuts[0], cuts[-1], cost) == (0, size, best[size])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for found in (packing.pack_documents(empty, PATH), bpe.round_trip(empty, PATH), token_counts.count_tokens(empty, PATH)):
        assert found.count() == 0


def test_every_character_is_cut_as_the_library_cuts_it():
    from tokenizers.pre_tokenizers import ByteLevel

    text = "".join(f"a{chr(k)}1{chr(k)}!" for k in range(0x110000) if k < 0x33000 or 0xE0000 <= k < 0xE0200 or k % 4096 == 0 if not 0xD800 <= k < 0xE000)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    expected = [start for _, (start, _) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
    assert pieces.piece_starts(codes, np.array([0, len(codes)])).tolist() == expected


def test_tables_of_a_worker_last_for_one_run():
    made = []
    table = spans.kept_for_run(1)(lambda: made.append(1) or len(made))
    found = []
    for run in ("one", "one", "two", "one"):
        spans.enter_run(run)
        found.append(table())
    assert found == [1, 1, 2, 3]
