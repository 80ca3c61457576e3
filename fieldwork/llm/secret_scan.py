"""Secrets in text: known forms, and tokens that a battery of randomness tests finds random.

Known forms are assignments to a name such as ``password`` or ``api_key``,
access key ids that begin with AKIA, and long hexadecimal runs. All other
tokens, of any length, get an encoding inferred from their characters (letters,
hex, base32, base36, base64). Its alphabet in order turns the token into numbers, which must pass

* a chi-squared test for uniform use of the alphabet,
* a runs test of the values above and below the middle, and
* a test of the correlation between neighbours.

Identifiers, paths and words also pass now and then, the shorter the likelier.
Each passing token therefore gets the chance that ordinary text, with its
pairs of letters, learned from the table, and its runs of one kind of character, would look as random
as this; that chance shrinks with every character. Over the whole table the
Benjamini-Hochberg rule then picks the tokens to report, so that the expected
share of false finds stays below ``fdr``.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.store import stored

#: Kind, pattern, group whose length counts, least length; in the order in which spans are listed.
FORMS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
]
KINDS = [kind for kind, *_ in FORMS] + ["random"]
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+")
#: No encoding has marks of both kinds. A token that does is a path or a sum, whose parts are tested.
PART, MIXED = re.compile(r"[^+/]+"), re.compile(r"[+/].*[_-]|[_-].*[+/]")

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabet by encoding, in the order in which encodings are tried.
ENCODINGS = {
    "lower": LOWER,
    "UPPER": UPPER,
    "letters": UPPER + LOWER,
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "BASE36": DIGITS + UPPER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
CHARACTERS = {name: frozenset(alphabet) for name, alphabet in ENCODINGS.items()}
#: Letters per 1000 in English text, a to z.
LETTERS = [82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1]
#: How often the next character of ordinary text is of the same kind (lower, upper, digit, mark).
STAY = 0.9
#: Evidence of tokens up to this length is remembered, as words come again and again.
WORD_LENGTH = 32
#: Chances are counted in steps of a tenth of a power of ten.
STEPS = 10


def inferred_encoding(token: str) -> str | None:
    """The first encoding that holds all characters; None for digits alone, which ordinary numbers use as evenly."""
    if token.isdigit():
        return None
    own = set(token)
    return next((name for name, characters in CHARACTERS.items() if own <= characters), None)


def randomness(token: str, encoding: str) -> tuple[float, float, float]:
    """P values of the three tests: uniformity over quarters of the alphabet, runs, correlation."""
    alphabet = ENCODINGS[encoding]
    values = np.array([alphabet.index(c) for c in token], float)
    n, size = len(values), len(alphabet)
    quarters = np.bincount((values * 4 // size).astype(int), minlength=4)
    x = float(((quarters - n / 4) ** 2).sum() / (n / 4))
    uniform = math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    high = values >= size / 2
    a, b = int(high.sum()), int((~high).sum())
    if not a or not b:
        return uniform, 0.0, 0.0
    mean = 1 + 2 * a * b / n
    spread = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    centred = values - values.mean()
    r = float((centred[1:] * centred[:-1]).sum() / (centred**2).sum())
    return (
        uniform,
        math.erfc(abs(runs - mean) / math.sqrt(2 * spread)),
        math.erfc(abs(r + 1 / n) * math.sqrt(n / 2)),
    )


def _kind(char: str) -> int:
    return 0 if char in LOWER else 1 if char in UPPER else 2 if char in DIGITS else 3


def _follows(kind: int, before: int | None) -> float:
    """Chance of a kind of character after another; capitals begin words as often as they go on."""
    if before is None:
        return 0.25
    if before == 1:
        return STAY / 2 if kind < 2 else (1 - STAY) / 2
    return STAY if kind == before else (1 - STAY) / 3


FOLLOWS = {(kind, before): math.log10(_follows(kind, before)) for kind in range(4) for before in (None, 0, 1, 2, 3)}
#: Kind of each character, and its place in the alphabet (0: no letter).
PLACES = {c: (_kind(c), LOWER.find(c.lower()) + 1) for c in LOWER + UPPER + DIGITS + "+/-_"}
OTHERS = {2: math.log10(0.1), 3: math.log10(0.5)}


def letter_chances(docs: DataFrame) -> list[list[float]]:
    """Logarithms of the chance of each letter after each other (0: no letter) in the texts of ``docs``.

    A tenth of each chance is the letter's own frequency, so that a few rare
    pairs, as in names, don't make a word look random.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(27 * 27, np.int64)
        for frame in frames:
            for text in frame["text"]:
                codes = np.frombuffer((text or "").encode("ascii", "replace"), np.uint8) | 32
                codes = np.where((codes >= 97) & (codes <= 122), codes - 96, 0).astype(np.int64)
                total += np.bincount(codes[:-1] * 27 + codes[1:], minlength=27 * 27)
        yield pd.DataFrame({"pair": np.arange(27 * 27), "n": total})

    pairs = np.zeros(27 * 27)
    for row in docs.select("text").mapInPandas(counted, "pair int, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        pairs[row[0]] = row[1]
    pairs = pairs.reshape(27, 27)[:, 1:]
    usual = np.array(LETTERS) / sum(LETTERS)
    own = (pairs.sum(axis=0) + 1000 * usual) / (pairs.sum() + 1000)
    after = (pairs + 1000 * own) / (pairs.sum(axis=1, keepdims=True) + 1000)
    return np.pad(np.log10(0.9 * after + 0.1 * own), ((0, 0), (1, 0))).tolist()


def text_chance(token: str, encoding: str, letters: list[list[float]]) -> float:
    """Upper bound, as a power of ten, of the chance that ordinary text looks as random as ``token``.

    A likelihood ratio of random characters to ordinary text exceeds c with
    chance 1 / c at most when the text is ordinary.
    """
    ratio = -len(token) * math.log10(len(ENCODINGS[encoding]))
    before, last = None, 0
    for char in token:
        kind, place = PLACES[char]
        ratio -= (letters[last][place] if place else OTHERS[kind]) + FOLLOWS[kind, before]
        before, last = kind, place
    return min(0.0, -ratio)


def evidence(token: str, letters: list[list[float]], alpha: float, least: int) -> int | None:
    """Steps of evidence that ``token`` is random; None without an encoding.

    0 if they are fewer than ``least`` or a test fails at level ``alpha``.
    """
    encoding = inferred_encoding(token)
    if encoding is None:
        return None
    steps = int(-text_chance(token, encoding, letters) * STEPS)
    return steps if steps >= least and min(randomness(token, encoding)) >= alpha else 0


def _token_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in TOKEN.finditer(text):
        if MIXED.search(match[0]):
            yield from (part.span() for part in PART.finditer(text, *match.span()))
        else:
            yield match.span()


def scan_text(
    text: str, judged: Callable[[str], int | None]
) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]], int]:
    """Known forms as (start, kind number, end) in order, tokens as (start, end, steps of evidence), number tested.

    ``judged`` gives a token's evidence. Tokens without evidence are only counted.
    """
    forms = []
    for number, (_, pattern, group, length) in enumerate(FORMS):
        forms += [(m.start(), number, m.end()) for m in pattern.finditer(text) if len(m[group]) >= length]
    forms.sort()
    starts, reach = [start for start, *_ in forms], list(accumulate((end for *_, end in forms), max))
    tokens, tested = [], 0
    for start, end in _token_spans(text):
        before = bisect_left(starts, end)
        if before and reach[before - 1] > start:  # part of a known form
            continue
        steps = judged(text[start:end])
        if steps is None:
            continue
        tested += 1
        if steps:
            tokens.append((start, end, steps))
    return forms, tokens, tested


def _threshold(found: DataFrame, fdr: float) -> int | None:
    """Least evidence to report by the Benjamini-Hochberg rule, from counts per step."""
    total, upto = found.agg(F.sum("tested")).first()[0], 0
    tokens = found.select(F.explode("tokens.steps").alias("steps"))
    counts = tokens.groupBy("steps").count().collect()  # a few thousand steps at most: evidence is capped
    least = None
    for row in sorted(counts, key=lambda row: -row["steps"]):
        upto += row["count"]
        if 10 ** (-row["steps"] / STEPS) <= fdr * upto / total:
            least = row["steps"]
    return least


def find_secrets(docs: DataFrame, fdr: float = 0.01, alpha: float = 0.001) -> DataFrame:
    """Secrets of every row of ``docs``: doc_id, n_assign, n_access, n_hex, base_sha256, found.

    ``found`` lists start, kind, end (code points, end exclusive) by start,
    then kind; ``base_sha256`` is the digest of the known forms written as
    kind:start:end and joined by commas. ``docs`` needs doc_id and text; a null
    text counts as empty. Rows that repeat are reported each time.
    """

    # No token with a chance above fdr is ever reported, however many others are.
    enough = max(1, math.floor(-math.log10(fdr) * STEPS))

    letters = letter_chances(docs)

    def scanned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(1 << 16)(lambda token: evidence(token, letters, alpha, enough))

        def judged(token: str) -> int | None:
            return known(token) if len(token) <= WORD_LENGTH else evidence(token, letters, alpha, enough)

        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                forms, tokens, tested = scan_text(text or "", judged)
                listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in forms)
                rows.append(
                    (
                        doc_id,
                        *(sum(kind == k for _, kind, _ in forms) for k in range(3)),
                        hashlib.sha256(listed.encode()).hexdigest(),
                        [{"start": a, "kind": k, "end": b} for a, k, b in forms],
                        [{"start": a, "end": b, "steps": min(s, 3000)} for a, b, s in tokens],
                        tested,
                    )
                )
            yield pd.DataFrame(rows, columns=["doc_id", *counts, "base_sha256", "forms", "tokens", "tested"])

    counts = ["n_assign", "n_access", "n_hex"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,"
        " forms array<struct<start: int, kind: int, end: int>>, tokens array<struct<start: int, end: int, steps: int>>,"
        " tested bigint"
    )
    found = stored(docs.select("doc_id", "text").mapInPandas(scanned, schema), "secrets")
    least = _threshold(found, fdr)
    random = F.transform(
        F.filter("tokens", lambda t: t["steps"] >= F.lit(least)),
        lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")),
    )
    every = F.array_sort(F.concat("forms", random)) if least is not None else F.col("forms")
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        every,
        lambda s: F.struct(
            s["start"].alias("start"), F.element_at(names, s["kind"] + 1).alias("kind"), s["end"].alias("end")
        ),
    )
    return found.select("doc_id", *counts, "base_sha256", named.alias("found"))
