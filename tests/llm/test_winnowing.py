"""Benchmark passages in documents, compared with a search of every run of words."""

import hashlib
import re

import pytest

from ledgerloom.llm import winnowing

UPPER = str.maketrans(winnowing.UPPER, winnowing.LOWER)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def search(text, items):
    """Words hit and ids found, by comparing every run of words."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        there = words(passage)
        span = min(10, len(there))
        runs = {tuple(there[i : i + span]) for i in range(len(there) - span + 1)} if span else set()
        for i in range(len(own) - span + 1):
            if tuple(own[i : i + span]) in runs:
                hit.update(range(i, i + span))
                found.add(item)
    ids = sorted(str(i) for i in found if i is not None)
    return len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def numbered(first, count):
    """Made-up words that never repeat."""
    return " ".join(f"w{k}" for k in range(first, first + count))


@pytest.fixture(scope="module")
def tables(spark):
    long, other = numbered(0, 40), numbered(100, 12)
    items = [
        (10, long),
        (9, long.upper()),  # equal apart from letter case
        (None, other),
        (3, "Three short words"),
        (4, "élan"),
        (5, "a b a b a b a"),
        (6, "..."),
        (7, None),
        (7, ""),
    ]
    texts = [
        "before " + numbered(5, 10) + " after",
        numbered(5, 9),  # one word too few
        numbered(3, 20) + " gap " + numbered(3, 20) + "; " + numbered(20, 20),
        "x, three--SHORT\nwords. three short  word",
        "ÉLAN élan",  # only A-Z are lower-cased
        "a b a b a b a b a b a b a b a b",
        numbered(100, 12) + " " + other + " three short words",
        None,
        "",
        " .. \t",
        "clean words only " * 50,
        long * 30,
    ]
    documents = [(i, text, "x", 1) for i, text in enumerate(texts)]
    documents += [(0, texts[0], "x", 1), (0, "élan", "x", 1), (None, texts[3], "x", 1), (None, None, "x", 1)]
    return (
        spark.createDataFrame(documents, "doc_id long, text string, words string, version int"),
        spark.createDataFrame(items, "item_id long, text string"),
        documents,
        items,
    )


def order(rows):
    return sorted(rows, key=repr)


def test_hits_equal_a_full_search(tables, monkeypatch):
    documents, benchmark, texts, items = tables
    want = order((key, *search(text, items)) for key, text, *_ in texts)
    assert order(map(tuple, winnowing.contamination(documents, benchmark).collect())) == want
    monkeypatch.setattr(winnowing, "LISTED", 1)  # matches are no longer looked up one by one
    assert order(map(tuple, winnowing.contamination(documents, benchmark).collect())) == want


def test_empty_tables(tables):
    documents, benchmark, texts, _ = tables
    assert winnowing.contamination(documents.limit(0), benchmark).count() == 0
    rows = winnowing.contamination(documents, benchmark.limit(0)).collect()
    assert len(rows) == len(texts)
    assert not any(row.contaminated or row.n_hit or row.n_items for row in rows)


def test_only_spark_expressions_are_planned(tables):
    documents, benchmark, *_ = tables
    plan = winnowing.contamination(documents, benchmark)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
