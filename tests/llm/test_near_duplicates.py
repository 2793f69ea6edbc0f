"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

import pytest

from stresspanel.llm import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(texts, percent):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda x: x[0].lower(), text or ""))
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {key: key for key in texts}

    def root(key):
        while label[key] != key:
            key = label[key]
        return key

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {key: (len(sets[key]), root(key)) for key in keys}


def made_up_texts():
    chance = random.Random(8)
    word = lambda: "".join(chance.choice("abcdeilnorst") for _ in range(4))
    texts, number = {}, iter(range(1, 100_000))
    for group in range(12):
        base = [word() for _ in range(150)]
        place = chance.randrange(60)
        for copy in range(60 if group < 2 else 6):
            if copy == place:
                texts[next(number)] = " ".join(base)
            own = list(base)
            for _ in range(chance.randint(0, 5)):
                own[chance.randrange(len(own))] = word()
            texts[next(number)] = " ".join(own)
        # Revisions too far from the base, whose own copies share most changes.
        for _ in range(3):
            revised = list(base)
            for at in chance.sample(range(150), 5):
                revised[at] = word()
            for at in chance.sample(range(150), 3):
                texts[next(number)] = " ".join(revised[:at] + [word()] + revised[at + 1:])
        # A chain: each text is close to the next alone.
        for _ in range(8):
            at = chance.randrange(140)
            base = base[:at] + [word() for _ in range(6)] + base[at + 6:]
            texts[next(number)] = "\t".join(base).upper()
    for text in (None, "", " \n", "one two", "One  TWO", "one two three four five", "É a", "é a", "x" * 9000, "spam " * 4000, "spam " * 9):
        texts[next(number)] = text
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_components(spark, percent):
    texts = made_up_texts()
    documents = spark.createDataFrame([(k, x, "x") for k, x in texts.items()], "doc_id long, text string, class string").repartition(3)
    found = {x.doc_id: x for x in near_duplicates.link_documents(documents, percent).collect()}
    expected = plain_components(texts, percent)
    assert {k: (x.n_shingles, x.component_id) for k, x in found.items()} == expected
    assert all(x.kept == (x.component_id == k) for k, x in found.items())


def test_tables_without_links(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.link_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b"), (1, "a b"), (2, None), (None, "c"), (3, "a b")]
    found = near_duplicates.link_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((x.doc_id or 0, x.component_id or 0, x.kept) for x in found) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 2, True), (3, 1, False)]


def test_pairs_stay_unless_the_similarity_is_unlikely():
    least = near_duplicates.least_matches(85, 1e-4)
    assert least[0] == 0 and all(a <= b <= a + 1 for a, b in zip(least, least[1:], strict=False))
    assert 60 < least[120] < 90
