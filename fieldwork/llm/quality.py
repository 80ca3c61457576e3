"""Text quality by the perplexity of an n-gram model trained on trusted text.

The model is an interpolated modified Kneser-Ney 5-gram over characters,
folded to 64 symbols. Each language has its own limit: a quantile of the
perplexities of trusted texts that the model has not seen.

The counts grow with the trusted text and stay in a table. Documents are dealt
to batches of about ``BATCH`` characters. A batch asks for each of its n-grams
once; the join with the counts is dealt by n-gram, and its answers go back to
the batch. Only the lower orders, at most 64 ** 3 numbers or one megabyte,
are sent to all tasks.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldwork.llm.store import stored

SYMBOLS = 64
SHAPE = (SYMBOLS, SYMBOLS, SYMBOLS)
ORDER = 5
#: Characters of a batch of documents, which one task holds in memory.
BATCH = 32 << 20
#: Characters taken at a time, which bounds memory on very long texts.
SLICE = 1 << 20
#: Perplexities are compared as logarithms (nats per character) in steps of this size.
STEP = 0.001


@cache
def _fold() -> np.ndarray:
    """Symbol of each code point below 65,536.

    0 white space and controls, 1-26 a-z, 27-52 A-Z (both with any accents), 53 digits,
    54-59 the marks . , ' " - and ?!, 60 other ASCII marks, 63 anything else.
    Letters and vowel signs of other scripts are dealt to 1-52 by their code
    points, in which neighbours, and so most letters of an alphabet, differ.
    """
    table = np.full(1 << 16, 63, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        base = unicodedata.normalize("NFD", char)[0]
        if char.isspace() or code < 32:
            table[code] = 0
        elif base in string.ascii_letters:
            table[code] = string.ascii_letters.index(base) + 1
        elif char.isdigit():
            table[code] = 53
        elif char in ".,'\"-?!":
            table[code] = 54 + ".,'\"-?".find(char) if char != "!" else 59
        elif code < 127:
            table[code] = 60
        elif char.isalpha() or unicodedata.category(char)[0] == "M":
            table[code] = ord(char.lower()[0]) % 52 + 1
    return table


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Numbers of the text's n-grams of ``ORDER`` characters, in slices; spaces stand before it."""
    before = np.zeros(ORDER - 1, np.int64)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at : at + SLICE].encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = np.where(codes < 1 << 16, _fold()[codes & 0xFFFF], 63).astype(np.int64)
        symbols = np.concatenate((before, symbols))
        before = symbols[1 - ORDER :]
        found = np.zeros(len(codes), np.int64)
        for first in range(ORDER):
            found = found * SYMBOLS + symbols[first : first + len(codes)]
        yield found


def _summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, places = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(places, np.concatenate(counts), len(found)).astype(np.int64)


def counted(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, in order, and how often each occurs."""
    found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    waiting, size = [], 0
    for text in texts:
        for grams in ngrams(text or ""):
            waiting.append(grams)
            size += len(grams)
            if size >= SLICE:
                some, n = np.unique(np.concatenate(waiting), return_counts=True)
                found.append(some)
                counts.append(n)
                waiting, size = [], 0
    if waiting:
        some, n = np.unique(np.concatenate(waiting), return_counts=True)
        found.append(some)
        counts.append(n)
    return _summed(found, counts)


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 1, 2 and 3 or more (index 0: nothing).

    ``n1`` to ``n4`` are how many n-grams occur once to four times.
    """
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *np.clip(found, [0.05, 0.05, 0.05], [0.95, 1.95, 2.95])])


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of the last axis: discounted counts, and the rest of the mass by ``lower``."""
    discount = _discounts(*(float((counts == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    seen = np.maximum(total, 1)
    rest = np.where(total > 0, discount.sum(axis=-1, keepdims=True) / seen, 1.0)
    return (counts - discount) / seen + rest * lower


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probability of each symbol after each pair of symbols, from trigram counts."""
    pairs = (counts > 0).sum(axis=0)
    singles = (pairs > 0).sum(axis=0)
    one = _interpolated(singles, np.full(SYMBOLS, 1 / SYMBOLS))
    return np.log(_interpolated(counts, _interpolated(pairs, one))).astype(np.float32)


def _shares(counts: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """What one order of the model knows, from its n-grams (gram, n).

    First the share of its context that each n-gram keeps after the discount,
    then the rest of each context, which goes to the next lower order.
    """
    often = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    discounts = F.array(*(F.lit(float(d)) for d in _discounts(*often)))
    taken = F.get(discounts, F.least("n", F.lit(3)).cast("int"))
    context = F.shiftright("gram", 6)
    totals = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(taken).alias("taken"))
    shares = counts.withColumn("context", context).join(totals.drop("taken"), "context")
    return (
        shares.select(_key(order, F.col("gram")), ((F.col("n") - taken) / F.col("total")).alias("share")),
        totals.select(_key(order - 1, F.col("context")), (F.col("taken") / F.col("total")).alias("rest")),
    )


def _key(order: int, gram: Column) -> Column:
    return (gram + (order << 6 * ORDER)).alias("key")


def train(trusted: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The model of a table with a text column.

    Returns the table of the two highest orders (key: order and n-gram; share
    and rest as in ``_shares``) and the log probabilities of the orders below,
    by trigram number. Null and empty texts add nothing; without any text all
    symbols are equally likely.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            some, n = counted(text.as_py() for text in batch["text"])
            found.append(some)
            counts.append(n)
            if sum(map(len, found)) > SLICE:
                yield pa.record_batch(dict(zip(("gram", "n"), _summed(found, counts))))
                found, counts = [], []
        if found:
            yield pa.record_batch(dict(zip(("gram", "n"), _summed(found, counts))))

    counts = trusted.select("text").mapInArrow(count, "gram bigint, n bigint")
    highest = stored(counts.groupBy("gram").agg(F.sum("n").alias("n")), "ngram_counts")
    # lower orders count the different symbols before an n-gram
    middle = highest.groupBy((F.col("gram") % SYMBOLS**4).alias("gram")).agg(F.count("*").alias("n"))
    middle = stored(middle, "ngram_counts")
    lowest = np.zeros(SYMBOLS**3, np.int64)
    for row in middle.groupBy((F.col("gram") % SYMBOLS**3).alias("gram")).agg(F.count("*").alias("n")).toLocalIterator():
        lowest[row["gram"]] = row["n"]
    (shares, rests), (middle_shares, middle_rests) = _shares(highest, 5), _shares(middle, 4)
    both = middle_shares.join(rests, "key", "full").unionByName(shares, True).unionByName(middle_rests, True)
    return stored(both, "ngram_model"), kneser_ney(lowest.reshape(SHAPE)).ravel()


def _found(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, missing: float) -> np.ndarray:
    """The value of each asked key among sorted keys; ``missing`` where there is none."""
    if not len(keys):
        return np.full(len(asked), missing)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where((keys[at] == asked) & ~np.isnan(values[at]), values[at], missing)


def log_probabilities(grams: np.ndarray, keys: np.ndarray, share: np.ndarray, rest: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """Log probability of the last symbol of each n-gram, from the model's rows in order of their keys."""
    found = np.exp(lowest[grams % SYMBOLS**3].astype(np.float64))
    for order in (4, 5):
        part = grams % SYMBOLS**order
        kept = _found(keys, share, part + (order << 6 * ORDER), 0.0)
        found = kept + _found(keys, rest, part // SYMBOLS + (order - 1 << 6 * ORDER), 1.0) * found
    return np.log(found)


def surprise(docs: DataFrame, model: DataFrame, lowest: np.ndarray) -> DataFrame:
    """``docs`` as a struct ``doc``, with log_perplexity: the mean surprise per character in nats, null without text."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    batch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BATCH + 1))
    # both uses below read one shuffle of the texts
    batches = docs.select(batch.alias("batch"), F.struct(*docs.columns).alias("doc")).repartition("batch")
    shared = docs.sparkSession.sparkContext.broadcast(lowest)

    def texts(table: pa.Table) -> Iterator[str | None]:
        return (text.as_py() for part in table["doc"].chunks for text in pc.struct_field(part, "text"))

    def ask(table: pa.Table) -> pa.Table:
        grams, _ = counted(texts(table))
        keys = [np.unique(grams % SYMBOLS**order) + (order << 6 * ORDER) for order in (3, 4, 5)]
        # contexts end before the last symbol, so a text's last n-grams don't cover them all
        keys += [np.unique(grams % SYMBOLS**order // SYMBOLS) + (order - 1 << 6 * ORDER) for order in (4, 5)]
        keys = np.unique(np.concatenate(keys))
        return pa.table({"batch": pa.array(np.full(len(keys), table["batch"][0].as_py())), "key": keys})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("key")
        known = (answers[name].to_numpy() for name in ("key", "share", "rest"))
        grams, _ = counted(texts(table))
        logs = log_probabilities(grams, *known, shared.value)
        found = []
        for text in texts(table):
            total = sum(logs[np.searchsorted(grams, some)].sum() for some in ngrams(text or ""))
            found.append(-total / len(text) if text else None)
        return pa.table({"doc": table["doc"], "log_perplexity": pa.array(found, pa.float64())})

    asked = batches.groupBy("batch").applyInArrow(ask, "batch bigint, key bigint")
    answers = asked.join(model.hint("shuffle_hash"), "key").select("batch", "key", "share", "rest")
    schema = StructType([batches.schema["doc"], StructField("log_perplexity", DoubleType())])
    return batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, schema)


def language_limits(scored: DataFrame, quantile: float) -> DataFrame:
    """The exact quantile of log_perplexity per language, to a step: lang (null: all together), limit.

    Counts per step are summed first, so no task gathers a language.
    """
    step = F.ceil(F.col("log_perplexity") / STEP)
    counts = scored.where("log_perplexity is not null").groupBy("lang", step.alias("step")).count()
    counts = counts.where("lang is not null").unionByName(
        counts.groupBy("step").agg(F.sum("count").alias("count")).select(F.lit(None).cast("string").alias("lang"), "step", "count")
    )
    upto = Window.partitionBy("lang").orderBy("step")
    share = F.sum("count").over(upto) / F.sum("count").over(Window.partitionBy("lang"))
    return (
        counts.withColumn("share", share)
        .where(F.col("share") >= quantile)
        .groupBy("lang")
        .agg((F.min("step") * STEP).alias("limit"))
    )


def judge(
    docs: DataFrame, labels: DataFrame, quantile: float = 0.99, allowance: float = 4.0, columns: list[str] | None = None
) -> DataFrame:
    """``columns`` of ``docs`` (doc_id, text, lang, ...; all by default) with perplexity, limit and keep.

    Trusted are the documents that ``labels`` (doc_id, quality, toxic) calls
    good and not toxic. The model learns from one half of them; the other half
    sets the limits. A document is kept unless its log perplexity exceeds the
    ``quantile`` of its language by more than ``allowance`` / sqrt(characters),
    which is what chance does to a short text. A language without trusted
    documents, or none, takes the limit of all; without any trusted document
    everything with text is kept. Null and empty texts have no perplexity and
    are not kept.
    """
    columns = columns or docs.columns
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    learns = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
    # the labels grow with the corpus: their ids are shuffled, not sent to every task
    model = train(docs.select("doc_id", "text").join(trusted.where(learns).hint("shuffle_hash"), "doc_id", "left_semi"))
    needed = dict.fromkeys([*columns, "doc_id", "lang", "text"])
    scored = surprise(docs.select(*needed), *model).select(
        F.struct(*(F.col("doc")[name].alias(name) for name in columns)).alias("doc"),
        F.col("doc")["doc_id"].alias("doc_id"),
        F.col("doc")["lang"].alias("lang"),
        F.length(F.col("doc")["text"]).alias("length"),
        "log_perplexity",
    )
    scored = stored(scored, "perplexities")
    unseen = scored.select("doc_id", "lang", "log_perplexity").join(trusted.where(~learns), "doc_id", "left_semi")
    limits = stored(language_limits(unseen, quantile), "perplexity_limits")
    common = limits.where("lang is null").first()
    by_language = limits.where("lang is not null")
    limit = F.coalesce(F.col("limit"), F.lit(common["limit"] if common else None).cast("double"))
    within = F.col("log_perplexity") <= limit + F.lit(float(allowance)) / F.sqrt("length")
    return scored.join(by_language, "lang", "left").select(
        *(F.col("doc")[name].alias(name) for name in columns),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(limit).alias("limit"),
        (F.col("log_perplexity").isNotNull() & F.coalesce(within, F.lit(True))).alias("keep"),
    )
