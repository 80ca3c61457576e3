"""SentencePiece encoding and decoding of whole tables with batched numpy Viterbi.

Texts are cut wherever no piece of the vocabulary could span the cut, and equal
words are encoded once per batch. Words of equal length advance together, one
character at a time: hashes of all substrings that end there are looked up
among the sorted keys of the pieces, the best piece that may follow the one
before it wins, and a backpointer to it is stored.

For a model trained by pair merging, the best path is the one that merging
itself takes. Every prefix of a word has exactly one last piece that fits: one
that merging would leave standing beside the piece before it. Ids therefore
equal those of the SentencePiece library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Base of the polynomial hash of code points, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15 | 1
#: Characters taken at a time when a batch is cut into words, which bounds memory.
SLICE = 1 << 19
#: Letters of a part of a very long word. Repeats of up to 6 letters, and of many longer lengths, start alike in all parts.
PART = 720


@dataclass
class Pieces:
    """A vocabulary as arrays over piece ids, and tables for looking pieces up."""

    text: list[bytes]  # what a piece decodes to, before its spaces are turned back
    score: np.ndarray
    length: np.ndarray
    key: np.ndarray
    left: np.ndarray  # the two pieces that merging joins last; -1 for a single character
    right: np.ndarray
    sorted_keys: np.ndarray  # of the pieces that merging can reach
    sorted_ids: np.ndarray
    present: np.ndarray  # quick test by the key's top bits
    letter: np.ndarray  # number of each code point among those of longer pieces, else 0
    spans: np.ndarray  # whether a piece holds these two characters side by side
    byte_ids: np.ndarray  # ids for the 256 bytes of characters without a piece
    powers: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece ids of hashed strings, -1 where there is none."""
        found = np.full(len(keys), -1, np.int32)
        maybe = np.flatnonzero(self.present[keys >> np.uint64(44)])
        at = np.searchsorted(self.sorted_keys, keys[maybe])
        at[at == len(self.sorted_keys)] = 0
        hit = self.sorted_keys[at] == keys[maybe]
        found[maybe[hit]] = self.sorted_ids[at[hit]]
        return found

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves ``first`` and ``second`` side by side.

        The merges that built them are undone, latest first. The two are apart
        unless, at some moment, the parts that touched had a better merge than
        the one that came next; of equally good merges the left one is first.
        """
        apart = np.ones(len(first), bool)
        open_, a, b = np.arange(len(first)), first, second
        limit, tie = np.full(len(first), -np.inf, np.float32), np.zeros(len(first), bool)
        while len(open_):
            joined = self.find(self.key[a] * self.powers[self.length[b]] + self.key[b])
            score = np.where(joined >= 0, self.score[joined], -np.inf)
            merged = (joined >= 0) & ((score > limit) | (tie & (score == limit)))
            apart[open_[merged]] = False
            go = ~merged & ((self.left[a] >= 0) | (self.left[b] >= 0))
            open_, a, b = open_[go], a[go], b[go]
            undo_a = (self.left[a] >= 0) & ((self.left[b] < 0) | (self.score[a] < self.score[b]))
            limit, tie = np.where(undo_a, self.score[a], self.score[b]), ~undo_a
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart


def _last_merge(text: str, ids: dict[str, int], score: np.ndarray) -> tuple[int, int] | None:
    """The two pieces that merging ``text`` joins last; None if it doesn't end in one piece."""
    parts = list(text)
    while len(parts) > 1:
        merges = [(-score[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
        if not merges:
            return None
        i = min(merges)[1]
        last = parts[i], parts[i + 1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ids[last[0]], ids[last[1]]) if last[0] in ids and last[1] in ids else None


def load_pieces(path: str | None = None) -> Pieces:
    """The vocabulary of a SentencePiece model file; by default ``MODEL_FILE`` in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
    ids = {name: i for i, name in enumerate(names) if not special[i]}
    score = np.array([model.get_score(i) for i in range(size)], np.float32)
    length = np.array([len(x) for x in names], np.int64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.array([1] + [BASE] * (2 * int(length.max()) + 1), np.uint64))
    mask = (1 << 64) - 1

    def hashed(name: str) -> int:
        value = 0
        for char in name:
            value = (value * BASE + ord(char) + 1) & mask
        return value

    key = np.array([hashed(x) for x in names], np.uint64)
    left, right = np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    reached = []
    for name, i in ids.items():
        if len(name) > 1:
            if (parts := _last_merge(name, ids, score)) is None:
                continue
            left[i], right[i] = parts
        reached.append(i)
    reached = np.array(reached)[np.argsort(key[reached])].astype(np.int32)
    present = np.zeros(1 << 20, bool)
    present[key[reached] >> np.uint64(44)] = True
    longer = [names[i] for i in reached if length[i] > 1]
    letters = sorted(set("".join(longer)))
    letter = np.zeros(0x110000, np.uint16)
    letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    spans = np.zeros((len(letters) + 1,) * 2, bool)
    for name in longer:
        own = letter[[ord(c) for c in name]]
        spans[own[:-1], own[1:]] = True
    unknown = max(model.unk_id(), 0)
    bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    byte_ids = np.array([i if model.is_byte(i) else unknown for i in bytes_], np.int32)
    text = [b"" if special[i] else names[i].encode() for i in range(size)]
    for byte, i in enumerate(byte_ids):
        if i != unknown:
            text[i] = bytes([byte])
    return Pieces(
        text, score, length, key, left, right, key[reached], reached, present, letter, spans, byte_ids, powers
    )


def _viterbi(pieces: Pieces, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of equally long words (a row of code points each), end to end, and how many each has."""
    count, size = words.shape
    hashes = np.zeros((size + 1, count), np.uint64)
    for i in range(size):
        hashes[i + 1] = hashes[i] * np.uint64(BASE) + words[:, i] + np.uint64(1)
    last = np.full((size + 1, count), -1, np.int32)  # the backpointers
    longest = int(pieces.length[pieces.sorted_ids].max())
    for end in range(1, size + 1):
        open_ = np.arange(count)
        for length in range(min(end, longest), 0, -1):
            start = end - length
            found = pieces.find(hashes[end, open_] - hashes[start, open_] * pieces.powers[length])
            fits = found >= 0
            if start:
                fits[fits] = pieces.stay_apart(last[start, open_[fits]], found[fits])
            last[end, open_[fits]] = found[fits]
            open_ = open_[~fits]
            if not len(open_):
                break
    ids = np.full((count, size), -1, np.int32)
    at, rows = np.full(count, size), np.arange(count)
    for column in range(size - 1, -1, -1):
        own = last[at[rows], rows]
        ids[rows, column] = own
        at[rows] -= pieces.length[own]
        rows = rows[at[rows] > 0]
        if not len(rows):
            break
    return ids[ids >= 0], (ids >= 0).sum(axis=1)


def _long_word(pieces: Pieces, word: np.ndarray, step: int = PART) -> np.ndarray:
    """Ids of one very long word.

    Its parts overlap and are encoded side by side. Whether pieces may follow each
    other depends on neighbours alone, so two parts that have one piece in common
    go on as one. Where they have none, longer parts are tried.
    """
    size = step + step // 3
    if len(word) <= 2 * size:
        return _viterbi(pieces, word[None, :])[0]
    starts = np.arange(0, len(word) - size, step)
    ids, counts = _viterbi(pieces, word[starts[:, None] + np.arange(size)])
    parts = np.split(ids, np.cumsum(counts)[:-1])
    starts = np.append(starts, starts[-1] + step)
    parts.append(_viterbi(pieces, word[None, starts[-1] :])[0])
    found, kept = [], 0
    for part, after, begin, next_begin in zip(parts, parts[1:], starts.tolist(), starts[1:].tolist()):
        places = [start + np.cumsum(pieces.length[x]) for x, start in ((part, begin), (after, next_begin))]
        _, own, other = np.intersect1d(*(x * len(pieces.length) + y for x, y in zip(places, (part, after))), return_indices=True)
        if not len(own):
            return _long_word(pieces, word, 7 * step)
        found.append(part[kept : own[0] + 1])
        kept = other[0] + 1
    return np.concatenate([*found, parts[-1][kept:]])


def _segments(pieces: Pieces, texts: list[str | None]) -> Iterator[tuple[int, str]]:
    """Row numbers and texts with the leading space; very long texts in parts that no piece spans."""
    for row, text in enumerate(texts):
        text = SPACE + text if text else ""
        while len(text) > SLICE:
            cut = SLICE
            codes = [pieces.letter[ord(c)] for c in (SPACE if text[cut - 1] == " " else text[cut - 1], text[cut])]
            while cut > 1 and pieces.spans[codes[0], codes[1]]:
                cut -= 1
                before = SPACE if text[cut - 1] == " " else text[cut - 1]
                codes = [pieces.letter[ord(before)], codes[0]]
            cut = cut if cut > 1 else SLICE
            yield row, text[:cut]
            text = text[cut:]
        yield row, text


def _slices(segments: Iterator[tuple[int, str]]) -> Iterator[tuple[list[int], list[str]]]:
    rows, texts, size = [], [], 0
    for row, text in segments:
        if texts and size + len(text) > SLICE:
            yield rows, texts
            rows, texts, size = [], [], 0
        rows.append(row)
        texts.append(text)
        size += len(text)
    if texts:
        yield rows, texts


def encode_texts(pieces: Pieces, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and the offsets at which each text begins and the last one ends."""
    slices = []
    fresh: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for rows, parts in _slices(_segments(pieces, texts)):
        sizes = np.array([len(x) for x in parts])
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4").copy()
        if not len(codes):
            continue
        codes[codes == 0x20] = ord(SPACE)
        letters = pieces.letter[codes]
        first = np.concatenate(([True], ~pieces.spans[letters[:-1], letters[1:]]))
        heads = np.cumsum(sizes) - sizes
        first[heads[sizes > 0]] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(np.append(starts, len(codes)))
        # a word's key: its code points times powers of the base, counted from its end, and its length
        offset = np.repeat(starts + lengths, lengths) - np.arange(len(codes)) - 1
        powers = pieces.powers if offset.max() < len(pieces.powers) else _powers(int(offset.max()) + 1)
        keys = np.add.reduceat((codes.astype(np.uint64) + np.uint64(1)) * powers[offset], starts)
        keys ^= lengths.astype(np.uint64) << np.uint64(48)
        distinct, at, places = np.unique(keys, return_index=True, return_inverse=True)
        slices.append((distinct, places.astype(np.int32), rows, _words(first, heads, sizes)))
        for length in np.unique(lengths[at]):
            own = lengths[at] == length
            words = codes[starts[at[own]][:, None] + np.arange(length)]
            fresh.setdefault(int(length), []).append((distinct[own], words))
    if not slices:
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    keys, ids, counts = [], [], []
    for length, found in fresh.items():
        own, at = np.unique(np.concatenate([x for x, _ in found]), return_index=True)
        words = np.concatenate([x for _, x in found])[at]
        if length == 1:
            one = pieces.find(words[:, 0].astype(np.uint64) + np.uint64(1))
            spelled = [
                [i] if i >= 0 else pieces.byte_ids[list(chr(c).encode("utf-8", "surrogatepass"))].tolist()
                for i, c in zip(one.tolist(), words[:, 0].tolist())
            ]
            keys.append(own)
            ids.append(np.array([i for x in spelled for i in x], np.int32))
            counts.append(np.array([len(x) for x in spelled]))
            continue
        if length > 2 * PART:
            long = [_long_word(pieces, word) for word in words]
            keys.append(own)
            ids += long
            counts.append(np.array([len(x) for x in long]))
            continue
        step = max(1, (1 << 20) // length)
        for at in range(0, len(own), step):
            part, sizes = _viterbi(pieces, words[at : at + step])
            keys.append(own[at : at + step])
            ids.append(part)
            counts.append(sizes)
    keys, ids, counts = np.concatenate(keys), np.concatenate(ids), np.concatenate(counts)
    begins, order = np.cumsum(counts) - counts, np.argsort(keys)
    sorted_keys, found, per_text = keys[order], [], np.zeros(len(texts), np.int64)
    for distinct, places, rows, words in slices:
        which = order[np.searchsorted(sorted_keys, distinct)][places]
        many = counts[which]
        ends = np.cumsum(many)
        found.append(ids[np.repeat(begins[which] - ends + many, many) + np.arange(ends[-1])])
        upto = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(words)))]
        np.add.at(per_text, rows, np.diff(upto))
    return np.concatenate(found), np.concatenate(([0], np.cumsum(per_text)))


def _powers(count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.array([1] + [BASE] * count, np.uint64))


def _words(first: np.ndarray, heads: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Words in each part, of which some are empty."""
    upto = np.concatenate(([0], np.cumsum(first)))
    return upto[heads + sizes] - upto[heads]


def decode_ids(pieces: Pieces, ids: list[int]) -> str:
    """The text of a list of ids, without the leading space that encoding adds."""
    text = b"".join([pieces.text[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")
    return text[1:] if text.startswith(" ") else text


def encode(docs: DataFrame, pieces: Pieces, verify: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, ids and tokens (their number) of every row; null and empty texts get no ids.

    ``verify`` adds ``exact``: whether the ids decode to the text again. They do
    unless the text holds the character that stands for a space in pieces, or
    half of a surrogate pair. The columns named in ``keep`` come last, as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ids, offsets = encode_texts(shared.value, texts)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            columns = {"doc_id": batch.column(0), "ids": lists, "tokens": pa.array(np.diff(offsets), pa.int64())}
            if verify:
                spans = zip(texts, offsets.tolist(), offsets[1:].tolist())
                exact = [decode_ids(shared.value, ids[a:b].tolist()) == (text or "") for text, a, b in spans]
                columns["exact"] = pa.array(exact, pa.bool_())
            columns |= {name: batch.column(i) for i, name in enumerate(keep, 2)}
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>, tokens bigint" + ", exact boolean" * verify
    schema += "".join(f", {name} {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select("doc_id", "text", *keep).mapInArrow(encoded, schema)


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with a column ``text`` decoded from ``ids``; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array([None if x is None else decode_ids(shared.value, x) for x in ids.to_pylist()], pa.string())

    return encoded.withColumn("text", decoded("ids"))
