"""Linked tokens of two tokenizers, compared with a search over all pairs of tokens."""

import hashlib
import sys
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerloom.llm import token_alignment
from ledgerloom.llm.jobs import tokenizer_file
from tests.llm.conftest import prose

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    given = [
        "Unbelievable antidisestablishmentarianism, isn't it?",
        "  two  spaces\n\nand lines\t",
        "élan 中文 \U0001f600 mixed",
        "<|endoftext|> and <s> are plain text here </s>",
        "a" * 300,
        prose(1),
        prose(1),
        prose(2),
        " ",
        "",
        None,
    ]
    return [*enumerate(given), (3, given[3]), (None, "no key")]


def plain_alignment(texts):
    """Every overlap of two tokens' byte ranges, found with the tokenizers' own libraries."""
    first = Tokenizer.from_file(tokenizer_file(FILES[0]))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    known = token_alignment.byte_characters()
    aligned = []
    for key, text in texts:
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        tokens = (
            [bytes(known[c] for c in first.id_to_token(i)) for i in ids[0]],
            [
                bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in ((i, second.id_to_piece(i)) for i in ids[1])
            ],
        )
        if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
            aligned.append((key, [], [], [], []))
            continue
        ends = [[sum(map(len, t[: k + 1])) for k in range(len(t))] for t in tokens]
        links = [
            (a, b)
            for a, end_a, size_a in zip(ids[0], ends[0], map(len, tokens[0]), strict=True)
            for b, end_b, size_b in zip(ids[1], ends[1], map(len, tokens[1]), strict=True)
            if max(end_a - size_a, end_b - size_b) < min(end_a, end_b)
        ]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(own, at, strict=True) if start < e <= end] for own, at in zip(ids, ends, strict=True)])
            start = end
        aligned.append((key, *ids, groups, links))
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    best = {}
    for (a, _), count in counts.items():
        best[a] = max(best.get(a, 0), count)
    for key, a, b, groups, links in aligned:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            key,
            len(a),
            len(b),
            len(groups),
            len(links),
            sum(counts[pair] == best[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("shared", [token_alignment.SHARED_PAIRS, 20, 1])
def test_links_equal_a_full_search(spark, texts, shared):
    rows = [(key, text, 1, 2) for key, text in texts]
    frame = spark.createDataFrame(rows, "doc_id long, text string, pairs int, given int")
    made = token_alignment.align_tokens(frame, *map(tokenizer_file, FILES), shared=shared)
    assert sorted(map(tuple, made.collect()), key=repr) == sorted(plain_alignment(texts), key=repr)


def test_an_empty_table_gives_no_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(frame, *map(tokenizer_file, FILES)).count() == 0


def test_parts_of_a_long_text_give_the_same_ids(monkeypatch):
    both = token_alignment.TokenPair(*map(tokenizer_file, FILES))
    text = "  ".join(prose(seed) for seed in range(5)) + " x" * 50 + "y" * 3000
    (whole,) = both.encode([text])
    monkeypatch.setattr(token_alignment, "PART", 100)
    (parts,) = both.encode([text])
    assert len(list(token_alignment.parts_of(text))) > 20
    assert all(len(a) and (a == b).all() for a, b in zip(whole, parts, strict=True))


def test_a_text_is_aligned_at_once():
    both = token_alignment.TokenPair(*map(tokenizer_file, FILES))
    calls = []
    for words in (10, 1000):
        ((first, second),) = both.encode([prose(4, words)])
        calls.append(0)

        def count(frame, event, arg):
            calls[-1] += event == "call"

        sys.setprofile(count)
        try:
            both.align(first, second)
        finally:
            sys.setprofile(None)
    # New words take no steps of their own.
    assert calls[0] == calls[1]
