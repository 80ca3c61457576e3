"""Which tokens of two tokenizers cover the same bytes of a text.

One tokenizer is byte-level, the other a SentencePiece model with byte
fallback. Both give the span of each token. Spans are exact where a token ends
between two characters; where several tokens share a character, or a token has
no span of its own, the tokens' decoded bytes tell where each one ends. Places
where tokens of both end cut the text into groups, and two tokens are linked if
they overlap.

How many documents hold a link is counted over the whole corpus. Documents are
handled in batches. Each batch asks for the counts of the links that it holds,
once for each, so no task needs the counts of all links.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldwork.llm.store import stored
from fieldwork.llm.token_files import tokenizer_of
from fieldwork.llm.words import distinct_words, gathered, slices

MODEL_FILE = "piece_bpe_32k.model"
#: Characters aligned at a time, which bounds memory, and slices whose links are counted together.
SLICE, TOGETHER = 1 << 21, 4
#: Words encoded at a time; once ``KEPT`` words are known, no more are kept.
WORDS, KEPT = 1 << 14, 1 << 19


@dataclass
class Vocabulary:
    """What each id decodes to, the length of that, and the id in digits followed by either separator."""

    tokens: list[bytes]
    sizes: np.ndarray
    inside: np.ndarray
    closing: np.ndarray


def _vocabulary(tokens: list[bytes], closing: str) -> Vocabulary:
    names = range(len(tokens))
    inside, last = ([f"{i}{mark}" for i in names] for mark in (",", closing))
    return Vocabulary(tokens, np.array([len(x) for x in tokens]), np.array(inside, object), np.array(last, object))


def _byte_of_letter() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes.

    Printable characters of Latin-1 stand for themselves, the others for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_vocabulary(json: str) -> Vocabulary:
    own, letters = tokenizer_of(json), _byte_of_letter()
    names = (own.id_to_token(i) or "" for i in range(own.get_vocab_size()))
    return _vocabulary([bytes(letters[c] for c in name if c in letters) for name in names], "|")


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> tuple[SentencePieceProcessor, Vocabulary]:
    own = SentencePieceProcessor(model_proto=model)
    names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    tokens = [
        bytes([int(x[3:5], 16)]) if own.is_byte(i) else b"" if own.is_control(i) or own.is_unknown(i) else x.replace("▁", " ").encode()
        for i, x in enumerate(names)
    ]
    return own, _vocabulary(tokens, ";")


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from spans in bytes and the sizes of the decoded tokens.

    A span ends its token unless it is empty or the next token begins before its end.
    """
    shared = np.append(starts[1:] < ends[:-1], False)
    exact = (ends > starts) & ~shared
    upto = np.cumsum(sizes)
    anchor = np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))
    known = np.where(anchor >= 0, ends[anchor] - upto[anchor], 0)
    return np.where(exact, ends, known + upto)


@dataclass
class Words:
    """Tokens, groups and links of distinct words; counts are per word."""

    same: np.ndarray  # whether both tokenizers give back the word's bytes
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray  # ids of both tokens in one number, word by word
    groups: list[str]  # ids of each group, each group closed by ";"


def _faithful(words: list[str], ids: np.ndarray, counts: np.ndarray, tokens: list[bytes]) -> np.ndarray:
    """Which words the tokens' bytes spell."""
    ends = np.cumsum(counts).tolist()
    numbers = ids.tolist()
    if b"".join([tokens[i] for i in numbers]) == "".join(words).encode():
        return np.ones(len(words), bool)
    spans = zip(words, [0, *ends], ends)
    return np.array([b"".join([tokens[i] for i in numbers[a:b]]) == word.encode() for word, a, b in spans])


@lru_cache(maxsize=1)
def known_words(json: str, model: bytes) -> dict[str, tuple[bytes, bytes]]:
    """Tokens of the words that this Python worker has encoded, kept from task to task."""
    return {}


def _parts(table: np.ndarray, counts: list[int]) -> Iterator[bytes]:
    """Each word's rows of a table of ids and spans, as bytes."""
    data, end = table.astype(np.int32).tobytes(), 0
    for count in counts:
        begin, end = end, end + 12 * count
        yield data[begin:end]


def _tokens(words: list[str], json: str, model: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For either tokenizer: id, start and end of all words' tokens, as the library gives them, and how many each word has."""
    first, (second, _), known = tokenizer_of(json), piece_model(model), known_words(json, model)
    new, fresh = [word for word in words if word not in known], {}
    for at in range(0, len(new), WORDS):
        some = new[at : at + WORDS]
        found = first.encode_batch(some, add_special_tokens=False)
        ids = [x.ids for x in found]
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(x.offsets for x in found)), np.int64).reshape(-1, 2)
        a = _parts(np.column_stack([np.fromiter(chain.from_iterable(ids), np.int64), spans]), [*map(len, ids)])
        # the model puts a space before what it is given
        pieces = [x.pieces for x in second.encode([word[1:] for word in some], return_type="proto", num_threads=1)]
        table = np.fromiter((x for own in pieces for p in own for x in (p.id, p.begin, p.end)), np.int64).reshape(-1, 3)
        fresh.update(zip(some, zip(a, _parts(table, [*map(len, pieces)]))))
    if len(known) < KEPT:
        known.update(fresh)
    for side in zip(*[known[word] if word in known else fresh[word] for word in words]):
        table = np.frombuffer(b"".join(side), np.int32).reshape(-1, 3).astype(np.int64)
        yield table, np.fromiter(map(len, side), np.int64, len(side)) // 12


def aligned_words(words: list[str], json: str, model: bytes) -> Words:
    """Tokens and links of words, each of which begins with a space."""
    a, (_, b) = byte_level_vocabulary(json), piece_model(model)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    byte_at = np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))))
    letters = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(letters) - letters
    (a_tokens, n_a), (b_tokens, n_b) = _tokens(words, json, model)
    # spans count characters of the word on one side, and bytes after its first space on the other
    a_ids, spans = a_tokens[:, 0], byte_at[a_tokens[:, 1:] + np.repeat(begins, n_a)[:, None]]
    a_ends = byte_ends(spans[:, 0], spans[:, 1], a.sizes[a_ids])
    b_ids, spans = b_tokens[:, 0], b_tokens[:, 1:] + np.repeat(byte_at[begins] + 1, n_b)[:, None]
    b_ends = byte_ends(spans[:, 0], spans[:, 1], b.sizes[b_ids])

    same = _faithful(words, a_ids, n_a, a.tokens) & _faithful(words, b_ids, n_b, b.tokens)
    if not same.all():
        kept_a, kept_b = np.repeat(same, n_a), np.repeat(same, n_b)
        a_ids, a_ends, b_ids, b_ends = a_ids[kept_a], a_ends[kept_a], b_ids[kept_b], b_ends[kept_b]
        n_a, n_b = n_a * same, n_b * same
    word_ends = byte_at[begins + letters]
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    places = np.union1d(a_ends, b_ends)  # each ends the overlap of one token with another
    links = a_ids[np.searchsorted(a_ends, places)] << 32 | b_ids[np.searchsorted(b_ends, places)]

    def per_word(ends: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0)

    # the tokens of each group in order, those of the first tokenizer before those of the second
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    a_upto = np.cumsum(np.bincount(a_group, minlength=len(cuts)))
    b_many = np.bincount(b_group, minlength=len(cuts))
    names = np.empty(len(a_ids) + len(b_ids), object)
    last = a_ends == cuts[a_group] if len(cuts) else np.zeros(0, bool)
    names[np.arange(len(a_ids)) + (np.cumsum(b_many) - b_many)[a_group]] = np.where(last, a.closing[a_ids], a.inside[a_ids])
    last = b_ends == cuts[b_group] if len(cuts) else np.zeros(0, bool)
    names[np.arange(len(b_ids)) + a_upto[b_group]] = np.where(last, b.closing[b_ids], b.inside[b_ids])
    names, ends = names.tolist(), np.cumsum(n_a + n_b).tolist()
    groups = ["".join(names[i:j]) for i, j in zip([0, *ends], ends)]
    return Words(same, n_a, n_b, per_word(cuts), per_word(places), links, groups)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass
class Batch:
    """Documents whose different links are numbered together."""

    counts: np.ndarray  # of each document, as in COUNTS
    groups: list[str]
    per_document: np.ndarray  # how many different links each document holds
    codes: np.ndarray  # their numbers, document by document
    times: np.ndarray  # and how often each occurs there
    links: np.ndarray


def align_texts(texts: list[str], json: str, model: bytes, digest: bool) -> Batch:
    """Align the tokens of each text with a space before it; empty texts, and ones that are not given back, have none."""
    counts, broken = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros(len(texts), bool)
    groups: list = [hashlib.sha256() if digest else [] for _ in texts]
    found = []
    for rows, parts, _ in slices([" " + text if text else "" for text in texts], SLICE):
        codes, bounds, words = distinct_words(parts)
        own = aligned_words(words.to_pylist(), json, model)
        table = np.column_stack([getattr(own, name) for name in COUNTS])
        later = counts[rows, 0] > 0
        counts[rows] += np.add.reduceat(table[codes], bounds[:-1])
        broken[rows] |= np.logical_or.reduceat(~own.same[codes], bounds[:-1])
        for row, begin, end, more in zip(rows, bounds.tolist(), bounds[1:].tolist(), later.tolist()):
            text = ";" * more + "".join([own.groups[c] for c in codes[begin:end].tolist()])[:-1]
            groups[row].update(text.encode()) if digest else groups[row].append(text)
        links, numbers = np.unique(own.links, return_inverse=True)
        numbers, upto = gathered(numbers, own.n_links, codes)
        held = np.repeat(rows, np.diff(upto[bounds])) * max(len(links), 1) + numbers
        held, times = np.unique(held, return_counts=True)
        row, number = np.divmod(held, max(len(links), 1))
        found.append((row, links[number], times))
    row, links, times = (np.concatenate(x) for x in zip(*found))
    real = ~broken[row]
    links, codes = np.unique(links[real], return_inverse=True)
    # a long text may hold the same link in several slices
    held, at = np.unique(row[real] * max(len(links), 1) + codes, return_inverse=True)
    row, codes = np.divmod(held, max(len(links), 1))
    counts[broken] = 0
    names = [(x.hexdigest() if digest else "".join(x)) if n else "" for x, n in zip(groups, counts[:, 0].tolist())]
    times = np.bincount(at, times[real], len(held)).astype(np.int32)
    return Batch(counts, names, np.bincount(row, minlength=len(texts)), codes.astype(np.int32), times, links)


def _runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that end with the text that fills ``TOGETHER`` slices."""
    begin, size = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size > TOGETHER * SLICE or i == len(texts):
            yield begin, i
            begin, size = i, 0


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))


def align_documents(docs: DataFrame, tokenizer: str, model: bytes, digest: bool = False) -> DataFrame:
    """A stored table with a row for each document, and one for each batch with its links and in how many documents each is.

    ``docs`` has doc_id and text; further columns are ignored. Columns: batch;
    doc_id, the counts and groups of a document, codes and times of its links;
    links and held of a batch. ``tokenizer`` and ``model`` are the contents of
    the two files. ``digest`` replaces groups by their SHA-256.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in batches:
            texts = [text or "" for text in rows["text"].to_pylist()]
            for begin, end in _runs(texts):
                own, some = align_texts(texts[begin:end], *shared.value, digest), end - begin
                number += 1
                documents = {
                    "batch": pa.array(np.full(some, number)),
                    "doc_id": rows["doc_id"].slice(begin, some),
                    **{name: pa.array(own.counts[:, i]) for i, name in enumerate(COUNTS)},
                    "groups": pa.array(own.groups, pa.string()),
                    "codes": _lists(own.codes, own.per_document),
                    "times": _lists(own.times, own.per_document),
                    "links": pa.nulls(some, pa.list_(pa.int64())),
                    "held": pa.nulls(some, pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_pydict(documents)
                held = np.bincount(own.codes, minlength=len(own.links))
                last = {"batch": pa.array([number]), "links": pa.array([own.links]), "held": pa.array([held])}
                yield pa.RecordBatch.from_pydict({k: last.get(k, pa.nulls(1, v.type)) for k, v in documents.items()})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"batch bigint, doc_id {kind}, " + ", ".join(f"{name} bigint" for name in COUNTS)
    schema += ", groups string, codes array<int>, times array<int>, links array<bigint>, held array<bigint>"
    return stored(docs.select("doc_id", "text").mapInArrow(aligned, schema), "token_alignment")


def _batch_links(aligned: DataFrame) -> DataFrame:
    pairs = aligned.where("links is not null").select("batch", F.posexplode(F.arrays_zip("links", "held")))
    return pairs.select("batch", F.col("pos").alias("code"), F.col("col.links").alias("link"), F.col("col.held").alias("held"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """Each pair of linked tokens: link, a_id, b_id, documents that hold it, and whether no other link of a_id is in more."""
    counts = _batch_links(aligned).groupBy("link").agg(F.sum("held").alias("documents"))
    counts = counts.withColumn("a_id", F.shiftright("link", 32).cast("int"))
    # a token's links are no more than the other vocabulary has ids
    most = F.max("documents").over(Window.partitionBy("a_id"))
    b_id = F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    return counts.select("link", "a_id", b_id.alias("b_id"), "documents", (F.col("documents") == most).alias("best"))


def align(docs: DataFrame, tokenizer: str, model: bytes, digest: bool = False) -> DataFrame:
    """Groups and links of every document's tokens, with how common the links are in the corpus.

    One row per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links that are their first token's most common one, ties
    included), count_sum (documents that hold a link, summed over all links) and
    groups: ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that either
    tokenizer doesn't give back byte by byte, have zeros and an empty string.
    """
    aligned = align_documents(docs, tokenizer, model, digest)
    counts = link_counts(aligned).select("link", "documents", "best")
    answers = _batch_links(aligned).join(counts, "link").select(
        F.col("batch").alias("asked_by"), "code", "documents", "best"
    )

    def summed(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        codes, documents = answers["code"].to_numpy(), np.zeros((2, answers.num_rows), np.int64)
        documents[:, codes] = answers["best"].to_numpy(), answers["documents"].to_numpy()
        held, times = (rows[name].combine_chunks() for name in ("codes", "times"))
        upto = np.concatenate(([0], np.cumsum(held.value_lengths().to_numpy())))
        values = documents[:, held.flatten().to_numpy()] * times.flatten().to_numpy()
        values = np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(values, axis=1)), axis=1)
        best, total = np.diff(values[:, upto], axis=1)
        columns = {name: rows[name] for name in ("doc_id", *COUNTS)}
        return pa.table(columns | {"n_best": best, "count_sum": total, "groups": rows["groups"]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in (*COUNTS, "n_best", "count_sum")) + ", groups string"
    documents = aligned.where("links is null").select("batch", "doc_id", *COUNTS, "groups", "codes", "times")
    return documents.groupBy("batch").cogroup(answers.groupBy("asked_by")).applyInArrow(summed, schema)


def model_bytes(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()
