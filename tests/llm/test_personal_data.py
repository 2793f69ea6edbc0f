"""Personal data, all of it made up for the test."""

import random
import re
import time

import pytest

from stresspanel.llm import personal_data as pii


def plain_spans(text):
    """The fixed patterns over the whole text."""
    found = [("email", *m.span()) for m in pii.EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in pii.IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    for kind, pattern, low, high in (("card", pii.CARD, 14, 19), ("phone", pii.PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or pii.passes_luhn(digits)):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], pii.KINDS.index(x[0])))


def test_runs_find_what_whole_texts_find():
    chance = random.Random(4)
    bits = ["a.b", "@", "x", ".com", "-", " ", "+", "(", ")", "1", "23", "4539", "1488", "0343", "6467", "127.0.0.1", "é", "@@", "999.1.1.1", "\n", ".", "+49 30 1234 5678", "٣"]
    for _ in range(6000):
        text = "".join(chance.choice(bits) for _ in range(chance.randint(0, 25)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_field_on_held_out_examples():
    chance, field = random.Random(99), pii.trained_field()
    right = sum(field.best(text) == truth for text, truth in (pii.made_up_example(chance) for _ in range(2000)))
    assert right >= 1800


def test_field_adds_forms_that_patterns_miss():
    base, found = pii.find_spans("Call (743) 555-3824 or write, version 3.0 of 2024-01-02.", pii.trained_field())
    assert base == [] and found == [("phone", 5, 19)]


@pytest.mark.parametrize("between", [",", " ", ", "])
def test_long_lists_on_one_line_are_found_once(between):
    text = between.join(f"10.{k}.7.{k + 1}" for k in range(200))
    base, found = pii.find_spans(text, pii.trained_field())
    assert len(base) == 200 and found == base


def test_best_segmentation_matches_all_segmentations():
    chance, field = random.Random(8), pii.trained_field()
    bits = ["10.0.0.1", "a@b.com", "(743)", "555-3824", "4539", "1488", "0343", "6467", " ", " ", "-", "x", ",", "@"]
    for _ in range(300):
        region = "".join(chance.choice(bits) for _ in range(chance.randint(1, 5)))
        size, found = field.scores(region)

        def best(at):
            """The highest score of any choice of spans from token ``at`` on."""
            return 0.0 if at == size else max([best(at + 1), *(max(x[5]) + best(x[1]) for x in found if x[0] == at)])

        score = {(kind, x[2], x[3]): value for x in found for kind, value in zip(pii.KINDS, x[5], strict=True)}
        assert sum(score[x] for x in field.best(region)) == pytest.approx(best(0))


def test_numbers_without_a_right_check_digit_are_no_cards():
    chance, field = random.Random(5), pii.trained_field()
    for _ in range(500):
        number = "".join(chance.choice("0123456789") for _ in range(16))
        for text in (number, f"{number} 12", "-".join(re.findall("....", number))):
            assert all(pii.passes_luhn(pii.digits_of(text[a:b])) for kind, a, b in pii.find_spans(text, field)[1] if kind == "card")


@pytest.mark.parametrize("text", ["12," * 100_000, "12 " * 30_000, "a@" * 50_000, "ab" * 200_000])
def test_long_lists_take_linear_time(text):
    start = time.process_time()
    assert pii.find_spans(text, pii.trained_field())[1] == []
    assert time.process_time() - start < 20


def test_table(spark):
    # The fourth text's phone number runs on into the address, so only the field finds it.
    rows = [(1, "Ann ann.b@mail.example.com, 4539148803436467!", "x"), (2, None, "x"), (3, "", "x"), (4, "🙂 +1 (017) 555-7713 10.0.0.255", "x"), (5, "1" * 30_000, "x"), (5, "plain words", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(2)
    found = {(x.doc_id, x.redacted): [tuple(s) for s in x.base] for x in pii.find_personal_data(documents).collect()}
    assert found == {(1, "Ann [EMAIL], [CARD]!"): [("email", 4, 26), ("card", 28, 44)], (2, None): [], (3, ""): [], (4, "🙂 [PHONE] [IP]"): [("ip", 20, 30)],
                     (5, "1" * 30_000): [], (5, "plain words"): []}
    assert pii.find_personal_data(documents.limit(0)).count() == 0
