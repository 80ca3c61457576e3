"""Token files, token alignment and whitening against plain versions, on texts and vectors made up here."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldwork.llm import token_alignment, token_files
from fieldwork.llm.token_alignment import align, align_documents, link_counts, model_bytes
from fieldwork.llm.token_files import pack, read_ids, read_range, tokenizer_json, tokenizer_of, unpack, write_ids
from fieldwork.llm.whitening import count_above, leading_components, whiten

# odd white space, scripts and special strings, made up for the test
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "the cat sat on the mat, the cat said.", "the cat sat on the mat, the cat said.",
    "line\n next\n\n  indented\t\ttabs \n", "naïve café 中文的 text \U0001f469‍\U0001f680 x　y \xa0 z",
    "a ▁ b", "<|endoftext|> <s> </s>", "x\x00y \x1c z", "it's they'll 12345 !?", "Don't, “quote”—x1,2 a×b ok...\n\n\nNext: é, ß! ñ7 'tis", "é cole " * 40, "\n", "word " * 300,
]


@pytest.fixture
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_json(), model_bytes()


def table(spark, texts):
    rows = [(i * 7 % 1000 if i else None, text, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(3)


@pytest.mark.parametrize("bits", [1, 3, 8, 16, 17, 31])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 150_001)
    packed = pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for first, count in ((0, len(ids)), (1, 7), (149_999, 2), (65_535, 3), (5, 0)):
        assert (unpack(packed, bits, first, count) == ids[first : first + count]).all()


@pytest.mark.parametrize("limit", [token_files.SLICE, 64])
def test_files_hold_the_ids_of_whole_texts(spark, tmp_path, vocabularies, monkeypatch, limit):
    monkeypatch.setattr(token_files, "SLICE", limit)
    tokenizer, _ = vocabularies
    docs = table(spark, ODD)
    write_ids(docs, f"{tmp_path}/ids", tokenizer)
    found = read_ids(spark, f"{tmp_path}/ids").collect()
    own, start, every = tokenizer_of(tokenizer), 0, []
    want = {}
    for row in sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = [*own.encode(row.text or "", add_special_tokens=False).ids, 0]
        want[row.doc_id] = (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)
        every += ids
    assert {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in found} == want and len(found) == len(ODD)
    for first, count in ((0, 5), (len(every) // 2, 40), (len(every) - 3, 10), (len(every) + 5, 2)):
        assert read_range(spark, f"{tmp_path}/ids", first, count).tolist() == every[first : first + count]


def test_no_documents_give_no_ids(spark, tmp_path, vocabularies):
    write_ids(table(spark, ["x"]).limit(0), f"{tmp_path}/ids", vocabularies[0])
    assert read_ids(spark, f"{tmp_path}/ids").count() == 0


def slow_alignment(texts, own, model):
    """Groups and links from the decoded bytes of whole texts, pair by pair."""
    letters = {}
    for b in range(256):
        printable = 0x21 <= b < 0x7F or 0xA1 <= b < 0xAD or b > 0xAD
        letters[chr(b) if printable else chr(0x100 + sum(not (0x21 <= x < 0x7F or 0xA1 <= x < 0xAD or x > 0xAD) for x in range(b)))] = b
    found, held = [], Counter()
    for text in texts:
        a = own.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in own.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
        want = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != want or b"".join(b_bytes) != want:
            found.append(([], 0, 0, ""))
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        links = [
            (x, y)
            for i, x in enumerate(a)
            for j, y in enumerate(b)
            if max(a_ends[i] - len(a_bytes[i]), b_ends[j] - len(b_bytes[j])) < min(a_ends[i], b_ends[j])
        ]
        cuts, groups = sorted(set(a_ends) & set(b_ends)), []
        for low, high in zip([0, *cuts], cuts):
            sides = [",".join(str(x) for x, end in zip(ids, ends) if low < end <= high) for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(sides))
        held.update(set(links))
        found.append((links, len(a), len(b), ";".join(groups)))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [
        (a, b, g.count("|"), len(s), sum(held[x] == best[x[0]] for x in s), sum(held[x] for x in s), g) for s, a, b, g in found
    ], held


@pytest.mark.parametrize("limit", [token_alignment.SLICE, 64])
def test_alignment_equals_pairs_of_decoded_tokens(spark, vocabularies, monkeypatch, limit):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(token_alignment, "SLICE", limit)
    docs = table(spark, ODD)
    rows = docs.collect()
    own, model = tokenizer_of(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    want, held = slow_alignment([r.text for r in rows], own, model)
    got = {r.doc_id: tuple(r)[1:] for r in align(docs, *vocabularies).collect()}
    assert got == {r.doc_id: w for r, w in zip(rows, want)}
    digests = {r.doc_id: r.groups for r in align(docs, *vocabularies, digest=True).collect()}
    assert digests == {r.doc_id: w[-1] and hashlib.sha256(w[-1].encode()).hexdigest() for r, w in zip(rows, want)}
    counts = link_counts(align_documents(docs, *vocabularies)).collect()
    assert {(r.a_id, r.b_id): r.documents for r in counts} == held
    assert align(docs.limit(0), *vocabularies).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_components_equal_those_of_a_full_solver(seed):
    rng = np.random.default_rng(seed)
    basis, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    spectrum = [rng.random(30), np.repeat(rng.random(10), 3), np.append([5, 5 - 1e-9, 1, 1], np.zeros(26)), np.ones(30)][seed % 4]
    matrix = (basis * spectrum) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(matrix, 8)
    assert len(values) == min(8, (spectrum > 1e-12).sum())
    assert np.allclose(values, np.sort(spectrum)[::-1][: len(values)], atol=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-10
    for shift in (0.3, 0.7, 4.0):
        assert count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((400, 12)) * np.linspace(3, 0.2, 12)).astype("float32")
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)]
    rows += [(None, good[0].tolist(), 1), (7, good[7].tolist(), 1)]
    bad = [(900, None, 1), (901, [float("nan")] * 12, 1), (902, [float("inf")] + [0.0] * 11, 1), (903, [None] * 12, 1), (904, [1.0], 1)]
    vectors = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<float>, component int").repartition(5)
    got = whiten(vectors, 3).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows], "float32").astype(float)).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    want = defaultdict(list)
    for i, row in enumerate(rows):
        for c in range(3):
            value, axis = values[-1 - c], basis[:, -1 - c]
            axis = axis * np.sign(axis[np.argmax(np.abs(axis))])
            far = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total))
            want[row[0], c + 1].append((far, centred[i] @ axis / value**0.5, value / values.sum()))
    assert len(got) == 3 * n
    for r in got:
        far, place, share = want[r.vec_id, r.component][0]
        assert (r.n, int(r.deviation)) == (n, far)
        assert abs(r.whitened - place) < 1e-9 and abs(r.explained - share) < 1e-12 and r.identity_error < 1e-9


def test_tables_without_variance_give_no_components(spark):
    schema = "vec_id bigint, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0


def test_checksum_is_of_little_endian_ids(spark, tmp_path, vocabularies):
    write_ids(table(spark, ["a b"]), f"{tmp_path}/ids", vocabularies[0])
    found = read_ids(spark, f"{tmp_path}/ids").selectExpr("crc32(ids) AS c").first().c
    ids = [*tokenizer_of(vocabularies[0]).encode("a b", add_special_tokens=False).ids, 0]
    assert found == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_slices_of_an_alignment_are_small_next_to_its_batches():
    texts = ["x" * token_alignment.SLICE] * 9
    ranges = list(token_alignment._runs(texts))
    assert ranges == [(0, 5), (5, 9)]
