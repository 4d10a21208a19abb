"""Byte-level BPE against tiktoken, wavelet files against the tokenizers library."""

import base64
import os
import tempfile

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerloom.llm import byte_bpe, text_units, wavelet
from ledgerloom.llm.jobs import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.ByteVocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference():
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ids(packed):
    return np.frombuffer(packed, dtype="<u4").tolist()


def test_encoding_equals_tiktoken(vocabulary, reference):
    rng = np.random.default_rng(0)
    signs = list("ab 's\n\t\r\x1c\x85\xa0 12é中!?　\U0001f600")
    texts = ["".join(rng.choice(signs, rng.integers(0, 14))) for _ in range(3000)]
    for text in [*texts, "a" * 5000, "unbelievable antidisestablishmentarianism"]:
        packed = vocabulary.encode(text)
        assert _ids(packed) == reference.encode_ordinary(text), repr(text)
        assert vocabulary.decode(packed) == text.encode()


def test_perfect_hash_holds_every_token_and_no_other(vocabulary):
    assert all(vocabulary.known.get(token) == i for i, token in enumerate(vocabulary.tokens))
    assert vocabulary.known.get(b"no such token here") is None
    assert byte_bpe.PerfectHash({}).get(b"a") is None


def test_documents_survive_the_round_trip(documents, vocabulary):
    rows = byte_bpe.decode(byte_bpe.encode(documents, vocabulary), vocabulary).collect()
    texts = sorted((d, (t or "").encode()) for d, t in documents.select("doc_id", "text").collect())
    assert sorted((r.doc_id, bytes(r.decoded)) for r in rows) == texts
    assert byte_bpe.encode(documents.limit(0), vocabulary).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    rng = np.random.default_rng(1)
    for size, largest in ((0, 5), (1, 1), (1300, 9), (3000, 70_000)):
        ids = rng.integers(0, largest, size)
        matrix = wavelet.WaveletMatrix.build(ids)
        assert (matrix.unpack() == ids).all()
        assert all(matrix.access(p) == ids[p] for p in range(0, size, 97))
        for token in {*ids[:20].tolist(), largest + 3}:
            places = np.flatnonzero(ids == token)
            assert matrix.count(token) == len(places)
            assert matrix.count(token, size // 3, size // 2) == ((places >= size // 3) & (places < size // 2)).sum()
            assert all(matrix.locate(token, k) == places[k] for k in range(0, len(places), 7))


def test_token_files_hold_every_document_in_order(spark, documents):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = tokenizer_file("word_bpe_49k.json")
    # Tiny shards and files, so that several of each are written.
    manifest = wavelet.write_tokens(documents, folder, path, 1, shard_bytes=100_000, file_tokens=100)
    assert manifest.count() > 3
    assert all(os.path.exists(os.path.join(folder, row.name)) for row in manifest.collect())
    rows = sorted(wavelet.read_tokens(manifest, folder).collect(), key=lambda r: (r.doc_id, r.start))
    known, start = Tokenizer.from_file(path), 0
    for row, (key, text) in zip(rows, sorted(documents.select("doc_id", "text").collect(), key=lambda r: r[0]), strict=True):
        want = [*known.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, _ids(row.token_ids)) == (key, start, len(want), want)
        start += len(want)
    empty = wavelet.write_tokens(documents.limit(0), folder + "/empty", path, 1)
    assert wavelet.read_tokens(empty, folder + "/empty").count() == 0


def test_word_tokenizer_equals_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        words = wavelet.WordTokenizer(file.read())
    rng = np.random.default_rng(2)
    signs = list("aBs 'tTrRe\n\t\x1c\x1f\x7f\x85\xa0 129é́Éßİ²ªµ中!?.,-“… 　K\U0001f600|<>")
    texts = ["".join(rng.choice(signs, rng.integers(0, 16))) for _ in range(5000)]
    texts += ["<|endoftext|> x<|startoftext|>", "it's IT'S '''s don't've 'tis", "\x1ca\nb\x1d", "z" * 3000]
    want = [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]
    for start in range(0, len(texts), 500):
        found = words.encode(texts[start : start + 500])
        for text, ids, expected in zip(texts[start:], found, want[start:]):
            assert _ids(ids) == expected, repr(text)


def test_new_words_share_the_steps_before_the_merges():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        words = wavelet.WordTokenizer(file.read())
    calls, cut = [], words.cut
    words.cut = lambda text: calls.append(text) or cut(text)
    words.encode([" ".join(f"é{k}" for k in range(500))])
    assert len(calls) == 1


def test_a_worker_keeps_the_memory_of_one_operator_only():
    first = text_units.lasting(text_units.Memo, len)
    assert text_units.lasting(text_units.Memo, len) is first
    assert text_units.lasting(text_units.Memo, str) is not first
    assert text_units.lasting(text_units.Memo, len) is not first
    text_units.forget()
    assert not text_units._lasting
