"""Personal data in texts: fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual forms.  The field adds what they miss, such as phone numbers
without a plus or cards in other spacing.  It scores whole candidate spans by
features of the span (digits, groups, check sum, what stands beside it) and
chooses boundaries and kinds together by dynamic programming; no span is
longer than a fixed number of tokens, so the work grows with the text.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.columns import with_new_column

KINDS = ("email", "ip", "card", "phone")
MOST_TOKENS = 14
#: Stretches of text are searched in pieces of at most this many characters.
PIECE_CHARACTERS = 4000
#: The model learns from so many made-up sentences.
SENTENCES = 700
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LEFT = re.compile(r"[A-Za-z0-9._%+-]")
_HOST = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check sum of a card number is right."""
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LEFT.match(text, start - 1):
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(done, at + 1))


def fixed_patterns(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns: kind, start, end (exclusive), by start and kind."""
    out = [("email", a, b) for a, b in _emails(text)]
    if _HINT.search(text):
        out += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", m.start(), m.end()))
        out += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that may hold personal data: from two words before a digit or @ to two words after the last near one."""
    start = end = -1
    for hint in re.finditer(r"[0-9@][0-9@.() +-]*", text):
        if hint.start() <= end:
            end = max(end, hint.end())
        else:
            if start >= 0:
                yield start, end
            start = max(end, hint.start() - 40, 0)
            end = hint.end()
        end = min(len(text), max(end, hint.end() + 40))
    if start >= 0:
        yield start, end


def features(text: str, start: int, end: int) -> tuple[bool, ...]:
    """What holds for a whole span and for what stands beside it."""
    span = text[start:end]
    groups = [g for g in _NOT_DIGIT.split(span) if g]
    digits = "".join(groups)
    n, letters = len(digits), any(c.isalpha() for c in span)
    before, after = text[start - 1 : start], text[end : end + 1]
    name, _, host = span.partition("@")
    return (
        True, letters, " " in span, "-" in span, "(" in span, "." in span, span[0] == "+", span[0] == "(", span[0].isalnum(), span[-1].isalnum(),
        "@" in span and bool(name) and " " not in span, "." in host and not host.endswith(".") and host[:1].isalnum(), span.count("@") > 1,
        not letters and len(groups) == 4 and span.count(".") == 3 and all(len(g) < 4 and int(g) < 256 for g in groups),
        n == 0, 0 < n < 7, 7 <= n < 10, n == 10, 10 < n < 14, 14 <= n < 20, n >= 20, 13 <= n < 20 and luhn(digits) and not letters,
        len(groups) == 1, len(groups) == 2, len(groups) == 3, len(groups) == 4, len(groups) > 4, not letters and len(groups) == 4 and {len(g) for g in groups} == {4},
        not letters and [len(g) for g in groups[-2:]] == [3, 4], bool(groups) and max(map(len, groups)) > 5,
        before.isalnum() or before in ("@", "+", "=", "/", '"') and before != "", after.isalnum() or after in ("@", "/", '"') and after != "", before in (".", "-") and before != "", after == "-" or after == "." and text[end + 1 : end + 2].isalnum(),
        bool(re.search(r"[^\w@.+%() -]", span)), bool(re.search(r"  |\n", span)), span.count("(") != span.count(")"),
    )


N_FEATURES = len(features("0", 0, 1))


class Candidates:
    """All spans of a stretch of text that could be personal data, and their features."""

    def __init__(self, text: str, start: int, end: int):
        self.tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
        self.spans: list[tuple[int, int]] = []
        rows = []
        has = [bool(_HINT.search(text, a, b)) for a, b in self.tokens]
        for i, (a, _) in enumerate(self.tokens):
            for j in range(i + 1, min(len(self.tokens), i + MOST_TOKENS) + 1):
                b = self.tokens[j - 1][1]
                if j > i + 1 and (gap := text[self.tokens[j - 2][1] : self.tokens[j - 1][0]]) and gap != " ":
                    break
                if any(has[i:j]) and b - a >= 6 and (text[b - 1].isalnum()):
                    self.spans.append((i, j))
                    rows.append(features(text, a, b))
        self.table = np.array(rows, dtype=np.float64).reshape(-1, N_FEATURES)
        self.ending: list[list[int]] = [[] for _ in range(len(self.tokens) + 1)]
        for k, (_, j) in enumerate(self.spans):
            self.ending[j].append(k)


def best_spans(found: Candidates, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best way to divide the tokens into spans of a kind and single tokens of none: kind, first token, last token + 1."""
    scores = found.table @ weights
    kind, top = scores.argmax(axis=1), scores.max(axis=1, initial=-np.inf)
    best, choice = [0.0], [None]
    for j in range(1, len(found.tokens) + 1):
        value, by = best[j - 1], None
        for k in found.ending[j]:
            if (own := best[found.spans[k][0]] + top[k]) > value:
                value, by = own, k
        best.append(value)
        choice.append(by)
    out, j = [], len(found.tokens)
    while j:
        if (k := choice[j]) is None:
            j -= 1
        else:
            out.append((int(kind[k]), *found.spans[k]))
            j = found.spans[k][0]
    return out[::-1]


def span_chances(found: Candidates, weights: np.ndarray) -> np.ndarray:
    """The probability of each span and kind under the field, summed over all divisions."""
    scores = found.table @ weights
    n = len(found.tokens)
    into, out_of = np.zeros(n + 1), np.zeros(n + 1)
    total = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
    starting: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (i, _) in enumerate(found.spans):
        starting[i].append(k)
    for j in range(1, n + 1):
        into[j] = np.logaddexp.reduce([into[j - 1], *(into[found.spans[k][0]] + total[k] for k in found.ending[j])])
    for i in range(n - 1, -1, -1):
        out_of[i] = np.logaddexp.reduce([out_of[i + 1], *(out_of[found.spans[k][1]] + total[k] for k in starting[i])])
    sides = np.array([into[i] + out_of[j] for i, j in found.spans]).reshape(-1, 1)
    return np.exp(sides + scores - into[n])


def made_up_sentences(rng: random.Random, n: int) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Invented sentences with invented personal data and harmless numbers, with the true spans."""
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuvéöñ") for _ in range(rng.randint(1, 9)))
    name = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        body = digits(rng.choice([13, 14, 15, 15, 15]))
        return next(body + d for d in "0123456789" if luhn(body + d))

    def grouped(number: str, by: str) -> str:
        return by.join(number[i : i + 4] for i in range(0, len(number), 4))

    def one() -> tuple[str | None, str]:
        kind = rng.choice([*KINDS, None, None, None, None])
        if kind == "email":
            return kind, rng.choice([name(), f"{name()}.{word()}{digits(rng.randint(0, 2))}", f"{word()}_{name()}"]) + "@" + rng.choice(["", "mail" + digits(1) + "."]) + name() + rng.choice([".example", ".com", ".org", ".example.com"])
        if kind == "ip":
            return kind, ".".join(str(rng.randint(0, 255)) for _ in range(4))
        if kind == "card":
            return kind, grouped(card(), rng.choice(["", "", " ", "-", "."]))
        if kind == "phone":
            a, b, c = digits(3), digits(3), digits(4)
            return kind, rng.choice([f"+{digits(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{digits(2)} {a} {b} {c}", f"{digits(1)}-{a}-{b}-{c}"])
        return None, rng.choice([
            digits(rng.randint(1, 9)), digits(rng.randint(10, 24)), f"{digits(1)}.{digits(1)}.", f"{digits(2)}.{digits(3)}", f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(2)}:{digits(2)}", f"{digits(1)}.{digits(2)}.{digits(1)}",
            "".join(rng.choice("0123456789abcdef") for _ in range(rng.randint(12, 40))), "".join(rng.choice("0123456789ABCDEFGHKLM") for _ in range(16)), f'{name()} = "{digits(12)}{name()}{digits(9)}"', f"@{name()}", f"{digits(3)} {digits(3)}", f"{digits(4)} {digits(4)}", f"{digits(2)} ({digits(4)})"])

    for _ in range(n):
        text, spans = word(), []
        for _ in range(rng.randint(1, 3)):
            text += " " + " ".join(word() for _ in range(rng.randint(1, 4))) + rng.choice([" ", " ", ", ", ": ", ".\n"])
            kind, value = one()
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice(["", "", ",", "."])
        yield text + " " + word(), spans


def learn(sentences: int = SENTENCES, rounds: int = 4, seed: int = 5) -> np.ndarray:
    """Weights (feature, kind) fitted to made-up sentences by their likelihood."""
    examples = []
    for text, spans in made_up_sentences(random.Random(seed), sentences):
        found = Candidates(text, 0, len(text))
        at = {(found.tokens[i][0], found.tokens[j - 1][1]): k for k, (i, j) in enumerate(found.spans)}
        truth = np.zeros((len(found.spans), len(KINDS)))
        for kind, a, b in spans:
            if (a, b) in at:
                truth[at[a, b], KINDS.index(kind)] = 1
        examples.append((found, truth))
    weights, squares = np.zeros((N_FEATURES, len(KINDS))), np.full((N_FEATURES, len(KINDS)), 1e-3)
    weights[0] = -3
    for _ in range(rounds):
        for at in range(0, len(examples), 20):
            slope = sum(found.table.T @ (truth - span_chances(found, weights)) for found, truth in examples[at : at + 20]) - 0.01 * weights
            squares += slope * slope
            weights += 0.5 * slope / np.sqrt(squares)
    return weights


def added_spans(text: str, base: list[tuple[str, int, int]], weights: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans that the field finds and that no fixed pattern's span touches.

    A long stretch, such as a table of numbers, is divided piece by piece.  The
    end of a piece is left to the next one, so a cut doesn't decide anything.
    """
    out, longest = [], max((e - s for _, s, e in base), default=0)
    for a, b in regions(text):
        while a < b:
            stop = min(b, a + PIECE_CHARACTERS)
            sure = stop if stop == b else stop - PIECE_CHARACTERS // 8
            first, last = (bisect_left(base, at, key=lambda s: s[1]) for at in (a - longest, stop))
            near, following = base[first:last], stop
            if _worth(text, a, stop, near):
                found = Candidates(text, a, stop)
                spans = [(kind, found.tokens[i][0], found.tokens[j - 1][1]) for kind, i, j in best_spans(found, weights)]
                done = max([a, *(end for _, start, end in spans if start < sure)])
                following = stop if stop == b else next((s for s, _ in found.tokens if s >= max(sure, done)), stop)
                out += [(KINDS[kind], start, end) for kind, start, end in spans if start < following and all(end <= s or e <= start for _, s, e in near)]
            elif stop < b:
                following = max(sure, a + 1)
                while following < stop and text[following - 1].isalnum():
                    following += 1
            a = following
    return out


def _worth(text: str, a: int, b: int, base: list[tuple[str, int, int]]) -> bool:
    """Whether a stretch has an @ or six digits outside the spans already found."""
    rest, at = [], a
    for _, s, e in base:
        if e > a and s < b:
            rest.append(text[at:s])
            at = max(at, e)
    rest = "".join([*rest, text[at:b]])
    return "@" in rest or sum(map(rest.count, "0123456789")) >= 6


def with_personal_data(documents: DataFrame, weights: np.ndarray | None = None, column: str = "personal") -> DataFrame:
    """Add ``column`` to every row of a frame with ``text``, which must not have a column of that name.

    It is a struct of ``base`` (spans of the fixed patterns), ``spans`` (all
    spans; both are arrays of kind, start and end in characters) and
    ``redacted``, the text with every span replaced by its kind in brackets.
    A null text has no spans and stays null.
    """
    weights = learn() if weights is None else weights
    span = "array<struct<kind string, start int, stop int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    @F.arrow_udf(f"base {span}, spans {span}, redacted string")
    def personal(texts: pa.Array) -> pa.Array:
        parts = [redact(texts.slice(at, 1000)) for at in range(0, len(texts), 1000)]
        return pa.chunked_array(parts, parts[0].type).combine_chunks() if len(parts) > 1 else parts[0] if parts else redact(texts)

    def redact(texts: pa.Array) -> pa.StructArray:
        base, every, redacted = [], [], []
        for value in texts:
            text = value.as_py()
            own = fixed_patterns(text or "")
            both = own
            if text and _HINT.search(text):
                both = sorted(own + added_spans(text, own, weights), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            if both:
                parts, at = [], 0
                for k, a, b in both:
                    if a >= at:
                        parts += [text[at:a], f"[{k}]"]
                    at = max(at, b)
                text = "".join([*parts, text[at:]])
            base.append([dict(zip(("kind", "start", "stop"), s)) for s in own])
            every.append([dict(zip(("kind", "start", "stop"), s)) for s in both])
            redacted.append(text)
        return pa.StructArray.from_arrays([pa.array(base, kind), pa.array(every, kind), pa.array(redacted, pa.string())], ["base", "spans", "redacted"])

    return with_new_column(documents, column, personal(F.col("text").cast("string")))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of personal data of each kind and where they are."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_personal_data(documents).select("doc_id", *map(count, KINDS), F.sha2(listed("personal.base").cast("binary"), 256).alias("base_sha256"), listed("personal.spans").alias("spans"))
