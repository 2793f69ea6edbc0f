"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual forms.  A semi-Markov conditional random field
adds forms that they miss: it scores whole candidate spans, and dynamic
programming over spans of bounded length picks their borders and kinds
together.  It is trained on made-up examples, so it learns nothing private.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from stresspanel.llm.spans import map_texts, text_slices

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# No match of a pattern reaches beyond such a run, so the patterns needn't scan the whole text.
MAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]+")
DIGIT_RUN = re.compile(r"[0-9+][\x20().0-9+-]*")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost and not overlapping within a kind, by start and kind."""
    found: list[Span] = []
    at = text.find("@")
    while at >= 0:
        start = at
        while start and MAIL_RUN.fullmatch(text, start - 1, start):
            start -= 1
        end = MAIL_RUN.match(text, start).end()
        found += [("email", *match.span()) for match in EMAIL.finditer(text, start, end)]
        at = text.find("@", end)
    for run in DIGIT_RUN.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        for match in IP.finditer(text, start, end):
            if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in match[0].split(".")):
                found.append(("ip", *match.span()))
        for match in CARD.finditer(text, start, end):
            digits = digits_of(match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
        for match in PHONE.finditer(text, start, end):
            if 10 <= len(digits_of(match[0])) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


# Where a candidate may lie: words with a digit or an at sign, and what joins them.
REGION = re.compile(r"(?<![^\s|])(?=[^\s|0-9@]*+[0-9@])(?:[^\s|]|[ ](?=[(]?[0-9@]|at |dot ))*+")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
LONGEST = 15  # tokens in a span
MOST_DIGITS = 19  # in a span without an at sign
MOST_CHARS = 320  # the longest e-mail address
ANY_DIGIT = str.maketrans("123456789", "000000000")
KNOWN_VIEWS = 1 << 16
BORDER = re.compile(r"[\w+(]")


def candidates(region: str) -> list[tuple[int, int, int, int]]:
    """Possible spans of a region: first token, token after the last, and their places in the text.

    No address or number contains a comma, and none has more than ``MOST_DIGITS``
    digits unless it has an at sign, so long lists have few.
    """
    tokens = [x.span() for x in TOKEN.finditer(region)]
    digits = [b - a if "0" <= region[a] <= "9" else 0 for a, b in tokens]
    found = []
    for i, (a, _) in enumerate(tokens):
        if not BORDER.match(region, a) or (i and region[a - 1].isalnum()):
            continue
        count, at_sign = 0, False
        for j in range(i, min(i + LONGEST, len(tokens))):
            start, b = tokens[j]
            if region[start] == "," or b - a > MOST_CHARS:
                break
            count += digits[j]
            at_sign = at_sign or region[start] == "@"
            if b - a >= 7 and (at_sign or 4 <= count <= MOST_DIGITS) and region[b - 1].isalnum() and (b == len(region) or not region[b].isalnum()):
                found.append((i, j + 1, a, b))
    return found


View = tuple[str, str, str, bool, bool]


def view_of(region: str, start: int, end: int) -> View:
    """What the field sees of a span: the text with its digits as 0, the characters beside it, and what its numbers are.

    Lists of numbers have few different views, so their features and scores are looked up.
    """
    text = region[start:end]
    masked = text.translate(ANY_DIGIT)
    before, after = region[max(0, start - 1):start], region[end:end + 1]
    in_bytes = "0000" not in masked and all(int(x) < 256 for x in re.findall(r"[0-9]+", text))
    return masked, before if not before.isalnum() else "a", after if not after.isalnum() else "a", in_bytes, 14 <= masked.count("0") <= 19 and passes_luhn(digits_of(text))


@lru_cache(maxsize=KNOWN_VIEWS)
def span_features(view: View) -> list[str]:
    """What a whole span looks like, and what stands beside it."""
    text, before, after, in_bytes, check_digit = view
    groups = re.findall(r"[0-9]+", text)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda x: str(len(x[0])), text))
    return ["bias", f"shape {shape[:24]}", f"digits {sum(map(len, groups))}", f"groups {len(groups)}", f"marks {''.join(sorted({c for c in text if not c.isalnum()}))[:6]}",
            f"letters {sum(c.isalpha() for c in text) > 0}", f"ats {text.count('@')}", f"dot after at {'.' in text.partition('@')[2]}", f"bytes {bool(groups) and in_bytes}",
            f"check digit {check_digit}", f"before {before}", f"after {after}", f"first {text[0] if not text[0].isalnum() else text[0].isdigit()}"]


def add_logs(values: list[float]) -> float:
    top = max(values)
    return top + log(sum(exp(x - top) for x in values))


class SpanField:
    """A semi-Markov random field: the score of a segmentation is the sum of its spans' scores."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = {}
        self.known: dict[View, list[float]] = {}

    def scores(self, region: str) -> tuple[int, list[tuple[int, int, int, int, list[str], list[float]]]]:
        """Number of tokens, and every candidate with its features and its score for each kind."""
        found = []
        for i, j, a, b in candidates(region):
            view = view_of(region, a, b)
            features = span_features(view)
            if (scores := self.known.get(view)) is None:
                if len(self.known) >= KNOWN_VIEWS:
                    self.known.clear()
                scores = self.known[view] = [sum(self.weights.get((kind, x), 0.0) for x in features) for kind in KINDS]
            found.append((i, j, a, b, features, scores))
        return len(TOKEN.findall(region)), found

    def best(self, region: str) -> list[Span]:
        """The segmentation of the highest score; tokens outside spans score 0."""
        size, found = self.scores(region)
        if not found:
            return []
        ending: dict[int, list] = {}
        for row in found:
            ending.setdefault(row[1], []).append(row)
        total: list[float] = [0.0] * (size + 1)
        choice: list = [None] * (size + 1)
        for j in range(1, size + 1):
            total[j] = total[j - 1]
            for i, _, a, b, _, scores in ending.get(j, ()):
                top = max(scores)
                if total[i] + top > total[j]:
                    total[j], choice[j] = total[i] + top, (i, (KINDS[scores.index(top)], a, b))
        spans, j = [], size
        while j > 0:
            if choice[j]:
                spans.append(choice[j][1])
                j = choice[j][0]
            else:
                j -= 1
        return spans[::-1]

    def learn(self, region: str, truth: list[Span], rate: float) -> None:
        """One gradient step on the log-likelihood of the true segmentation."""
        size, found = self.scores(region)
        forward, backward = [0.0] * (size + 1), [0.0] * (size + 1)
        ending: dict[int, list] = {}
        starting: dict[int, list] = {}
        for row in found:
            ending.setdefault(row[1], []).append(row)
            starting.setdefault(row[0], []).append(row)
        for j in range(1, size + 1):
            forward[j] = add_logs([forward[j - 1], *(forward[row[0]] + x for row in ending.get(j, ()) for x in row[5])])
        for i in range(size - 1, -1, -1):
            backward[i] = add_logs([backward[i + 1], *(backward[row[1]] + x for row in starting.get(i, ()) for x in row[5])])
        for i, j, a, b, features, scores in found:
            for kind, score in zip(KINDS, scores, strict=True):
                step = rate * (((kind, a, b) in truth) - exp(forward[i] + score + backward[j] - forward[size]))
                if abs(step) > 1e-5:
                    for x in features:
                        self.weights[kind, x] = self.weights.get((kind, x), 0.0) + step
        self.known.clear()


def made_up_example(chance: random.Random) -> tuple[str, list[Span]]:
    """A short text with an invented address or number of some form, or with a harmless number."""
    number = lambda size: "".join(chance.choice("0123456789") for _ in range(size))
    def card(right: bool = True) -> str:
        """16 digits whose last is the check digit, or isn't."""
        digits = number(15)
        return next(digits + x for x in "0123456789" if passes_luhn(digits + x) == right)

    word = lambda: "".join(chance.choice("abdeilmnorstu") for _ in range(chance.randint(2, 8)))
    group = chance.choice([" ", "-", "."])
    forms: list[tuple[str | None, Callable[[], str]]] = [
        ("email", lambda: f"{word()}{chance.choice(['', '.', '_'])}{number(chance.randint(0, 2))}@{word()}.{chance.choice(['com', 'org', 'net', 'example'])}"),
        ("email", lambda: f"{word()} @ {word()}.{chance.choice(['com', 'org'])}"),
        ("email", lambda: f"{word()}é{word()}@{word()}.{word()}.com"),
        ("ip", lambda: ".".join(str(chance.randint(0, 255)) for _ in range(4))),
        ("card", card), ("card", lambda: group.join(re.findall("....", card()))),
        (None, lambda: card(False)), (None, lambda: group.join(re.findall("....", card(False)))),
        ("phone", lambda: f"{chance.choice(['+1 ', '+1', '1 ', '1-', ''])}({number(3)}) {number(3)}-{number(4)}"),
        ("phone", lambda: f"{chance.choice(['+1-', '1-', ''])}{number(3)}{group}{number(3)}{group}{number(4)}"),
        ("phone", lambda: f"+{number(2)} {number(3)} {number(chance.randint(3, 4))} {number(chance.randint(3, 4))}"),
        (None, lambda: f"{number(1)}.{number(1)}{chance.choice(['', '.' + number(1), '.' + number(2)])}"),
        (None, lambda: f"{chance.randint(1900, 2099)}-{number(2)}-{number(2)}"), (None, lambda: f"{number(2)}.{number(2)}.{chance.randint(1900, 2099)}"),
        (None, lambda: f"{number(2)}:{number(2)}:{number(2)}"), (None, lambda: number(chance.randint(1, 9))), (None, lambda: number(chance.randint(20, 40))),
        (None, lambda: ",".join([number(2), *(number(3) for _ in range(chance.randint(1, 4)))])), (None, lambda: f"{number(3)}.{number(chance.randint(2, 8))}"),
        (None, lambda: "".join(chance.choice("0123456789abcdef") for _ in range(chance.choice([8, 18, 32, 40])))),
        (None, lambda: f"{word()}=" + "".join(chance.choice("0123456789abcdef") for _ in range(chance.choice([12, 18, 24])))), (None, lambda: f"@{word()}{number(2)}"),
        (None, lambda: f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}"), (None, lambda: f"{chance.randint(1900, 2099)}-{chance.randint(1900, 2099)}"),
        (None, lambda: f"{word()}-{number(4)}-{word()}"), (None, lambda: " ".join(number(chance.randint(1, 3)) for _ in range(chance.randint(3, 8)))),
    ]
    kind, form = chance.choice(forms)
    before, after = chance.choice(["", "", "(", '"', "="]), chance.choice(["", "", ".", ",", ")", "!!", '"', "###"])
    text = form()
    return before + text + after, [(kind, len(before), len(before) + len(text))] if kind else []


@lru_cache(maxsize=1)
def trained_field(examples: int = 6000, seed: int = 11) -> SpanField:
    """The field fitted on made-up examples; the same for the same arguments."""
    chance, field = random.Random(seed), SpanField()
    for k in range(examples):
        field.learn(*made_up_example(chance), rate=0.3 / (1 + 3 * k / examples))
    return field


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans: the field's are added where no pattern matched."""
    base = pattern_spans(text)
    more, k = [], 0
    for region in REGION.finditer(text):
        start, end = region.span()
        if end - start < 7:
            continue
        for kind, a, b in field.best(region[0]):
            a, b = a + start, b + start
            # Spans ascend, so a match that ends before this one can't overlap a later one.
            while k < len(base) and base[k][2] <= a:
                k += 1
            near = k
            while near < len(base) and base[near][1] < b and base[near][2] <= a:
                near += 1
            if near == len(base) or base[near][1] >= b:
                more.append((kind, a, b))
    return base, sorted(base + more, key=lambda x: (x[1], KINDS.index(x[0])))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each run of overlapping spans replaced by the kind of its first, as ``[EMAIL]``."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every text, and the text without it.

    Columns: id, ``base`` and ``found`` (arrays of kind, start and end in code points,
    by start: what the fixed patterns match, and all spans) and ``redacted``.
    A null or empty text has none; its redacted text is itself.  Rows that repeat an
    id stay apart, and other columns aren't read.  Runs where the rows lie.
    """
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    field = trained_field()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                base, found, redacted = [], [], []
                for text in batch.column(1).slice(start, stop - start).to_pylist():
                    own, every = find_spans(text, field) if text else ([], [])
                    base.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in own])
                    found.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in every])
                    redacted.append(redact(text, every) if every else text)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(base, kind_of), pa.array(found, kind_of), pa.array(redacted, pa.string())],
                                                 ["key", "base", "found", "redacted"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(documents, id_column, text_column, find, f"base {spans}, found {spans}, redacted string")
