"""Token ids of a corpus in files, each id in as few bits as the vocabulary needs.

The files hold blocks of whole documents in the order of their ids. A block
lists its documents and their sizes and holds their token ids packed to a fixed
width, so that any id's bits can be found by multiplication and a range can be
read without what stands before it. Blocks are rows of Parquet files: Spark
commits them, skips blocks by their position and reads them from any store.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldwork.llm.words import distinct_words, gathered, slices

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Characters encoded at a time, and words among them: both bound memory.
SLICE, WORDS = 1 << 24, 1 << 14
#: Once so many words are known, no more are kept.
KEPT = 1 << 19
#: The first place where a Latin letter meets another ASCII character, which byte-level vocabularies never join.
TAIL = r"(?s)^(?P<head>.*?[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{24f}])(?P<tail>[\x00-@\[-`{-\x7f].*)$"
#: Ids after which a block ends with the document at hand.
BLOCK = 1 << 17
#: Ids packed at a time: a multiple of 8, so that every run of them ends with a whole byte.
RUN = 1 << 16
#: Widths of whole numbers of bytes, which need no shifting.
WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default TOKENIZER_DIR, as text that can be sent to tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer_of(json: str) -> Tokenizer:
    """The tokenizer, which takes special tokens in a text for plain text; tasks run side by side, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(json)
    found.encode_special_tokens = True
    return found


@lru_cache(maxsize=1)
def known_words(json: str) -> dict[str, bytes]:
    """Ids of the words that this Python worker has encoded, kept from task to task."""
    return {}


def _ids(tokenizer: Tokenizer, known: dict[str, bytes], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and how many each has."""
    ids = list(map(known.get, words))
    at_new = [i for i, found in enumerate(ids) if found is None]
    keep = len(known) < KEPT
    for at in range(0, len(at_new), WORDS):
        places = at_new[at : at + WORDS]
        some = [words[i] for i in places]
        encodings = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        fresh = [array("I", encoding.ids).tobytes() for encoding in encodings]
        for i, found in zip(places, fresh):
            ids[i] = found
        if keep:
            known.update(zip(some, fresh))
    return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


def encoded(json: str, texts: list[str]) -> Iterator[tuple[np.ndarray, bool]]:
    """The ids of each text, in one or more parts, and whether a part is its text's last.

    Words are encoded apart from the punctuation after them, so that few are different.
    """
    tokenizer, known = tokenizer_of(json), known_words(json)
    for _, parts, ended in slices(texts, SLICE):
        codes, bounds, words = distinct_words(parts)
        cut = pc.extract_regex(words, TAIL)
        heads = pc.coalesce(pc.struct_field(cut, "head"), words)
        tails = pc.coalesce(pc.struct_field(cut, "tail"), "")
        both = pa.concat_arrays([heads, tails]).dictionary_encode()
        halves = both.indices.to_numpy().reshape(2, -1).T
        found, upto = gathered(*_ids(tokenizer, known, both.dictionary.to_pylist()), halves[codes].ravel())
        ends = upto[2 * bounds].tolist()
        for i, (begin, end) in enumerate(zip(ends, ends[1:]), 1):
            yield found[begin:end], ended or i < len(parts)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits`` bits each, lowest bit first."""
    if bits in WHOLE:
        return ids.astype(WHOLE[bits]).tobytes()
    runs = []
    for at in range(0, len(ids), RUN):
        wide = ids[at : at + RUN].astype("<u4").view(np.uint8).reshape(-1, 4)
        runs.append(np.packbits(np.unpackbits(wide, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes())
    return b"".join(runs)


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from number ``first`` on; only their own bytes are read."""
    if bits in WHOLE:
        return np.frombuffer(packed, WHOLE[bits], count, first * bits // 8).astype("<u4")
    found = np.empty(count, "<u4")
    for at in range(0, count, RUN):
        some = min(RUN, count - at)
        byte, skip = divmod((first + at) * bits, 8)
        end = -(-(skip + some * bits) // 8)
        own = np.unpackbits(np.frombuffer(packed, np.uint8, end, byte), bitorder="little")[skip : skip + some * bits]
        wide = np.zeros((some, 32), np.uint8)
        wide[:, :bits] = own.reshape(-1, bits)
        found[at : at + some] = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    return found


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of all rows (doc_id, text) to ``path``, ascending by doc_id.

    ``tokenizer`` is what ``tokenizer_json`` gives. Every document's ids are
    followed by ``end_id``, so null and empty texts have one id. Rows with equal
    or null doc_id all stay, nulls first; those with equal doc_id are ordered by
    a hash of the text.
    """
    bits = max(tokenizer_of(tokenizer).get_vocab_size() - 1, end_id, 1).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, names, sizes, ids, size, waiting = None, 0, [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            row = {"part": [part], "before": [before], "n": [size], "bits": [bits], "doc_ids": [names], "sizes": [sizes]}
            return pa.RecordBatch.from_pylist([{k: v[0] for k, v in row.items()} | {"ids": pack(np.concatenate(ids), bits)}], schema=schema)

        for batch in batches:
            schema = pa.schema(
                [("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64()), ("bits", pa.int32())]
                + [("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("sizes", pa.list_(pa.int64())), ("ids", pa.binary())]
            )
            part = batch["part"][0].as_py() if batch.num_rows else part
            doc_ids = iter(batch["doc_id"].to_pylist())
            for found, last in encoded(shared.value, [text or "" for text in batch["text"].to_pylist()]):
                ids.append(found)
                waiting += len(found)
                if not last:
                    continue
                ids.append(np.array([end_id], np.uint32))
                names.append(next(doc_ids))
                sizes.append(waiting + 1)
                size, waiting = size + waiting + 1, 0
                if size >= BLOCK:
                    yield block()
                    before, names, sizes, ids, size = before + size, [], [], [], 0
        if names:
            yield block()

    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(count, *order).sortWithinPartitions(*order)
    schema = f"part int, before bigint, n bigint, bits int, doc_ids array<{kind}>, sizes array<bigint>, ids binary"
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(packed, schema).write.parquet(path)


def blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of written files, with ``start``: the number of ids in all files before the block."""
    found = spark.read.parquet(path)
    parts = found.groupBy("part").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    # one row for each part that was written
    parts = F.broadcast(parts.select("part", upto.alias("part_start")))
    return found.join(parts, "part").withColumn("start", F.col("part_start") + F.col("before")).drop("part_start")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of written files: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian 32-bit numbers in one binary value, as
    ``np.frombuffer(ids, "<u4")`` takes them.
    """
    found = blocks(spark, path)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch["sizes"][i].values.to_numpy()
                ends = np.cumsum(sizes)
                packed = batch["ids"][i].as_buffer()
                bits = batch["bits"][i].as_py()
                ids = [unpack(packed, bits, end - n, n).tobytes() for end, n in zip(ends.tolist(), sizes.tolist())]
                starts = batch["start"][i].as_py() + ends - sizes
                columns = [batch["doc_ids"][i].values, pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    kind = found.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {kind}, start bigint, n_tokens bigint, ids binary"
    return found.select("start", "bits", "doc_ids", "sizes", "ids").mapInArrow(unpacked, schema)


def read_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on, over all documents; fewer at the end.

    Only blocks that hold some of them are unpacked.
    """
    end = start + count
    held = blocks(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n") > start))
    found = [np.zeros(0, "<u4")]
    for row in held.select("start", "n", "bits", "ids").orderBy("start").toLocalIterator():
        first, last = max(start - row.start, 0), min(end - row.start, row.n)
        found.append(unpack(row.ids, row.bits, first, last - first))
    return np.concatenate(found)
