"""Languages, quality, hosts, addresses, archives and mixing on small made-up tables."""

import gzip
import os
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import char_models, compression_classifier, host_rules, source_mixing, url_rules, warc
from ledgerloom.llm.jobs import SITE_RULES
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def bilingual(spark):
    """Made-up texts of two languages with different syllables."""
    one, two = "ka lo mi tu ne".split(), "schr ung ech pfl eit".split()
    rows = [
        (k, " ".join("".join(s[(k * 3 + i * j) % 5] for j in range(1, 4)) for i in range(40)), name, k % 2)
        for k in range(200)
        for name, s in [("aa", one) if k % 2 else ("bb", two)]
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_languages_are_told_apart(spark, bilingual, documents):
    models = char_models.train(bilingual.where("doc_id % 4 != 3 and doc_id % 4 != 2"))
    found = char_models.identify(bilingual, models).join(bilingual, "doc_id")
    assert found.where("lang_pred != lang or not accepted or score not between 0 and 1").count() == 0
    odd = {r.doc_id: r for r in char_models.identify(documents, models).collect()}
    assert all(odd[k].lang_pred == "und" and not odd[k].accepted for k in (5, 6, 7))
    nothing = char_models.train(bilingual.limit(0))
    assert {r.lang_pred for r in char_models.identify(documents, nothing).collect()} == {"und"}


def test_mislabelled_texts_do_not_open_the_door():
    def text(seed, syllables):  # made up, like the texts of two languages above
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=3)) for _ in range(40))

    known = {"aa": "ka lo mi tu ne".split(), "bb": "schr ung ech pfl eit".split()}
    other = "жо вы дя гю щё".split()
    words = {name: Counter(" ".join(text(k, s) for k in range(100)).split()) for name, s in known.items()}
    models = char_models.LanguageModels(words)
    clean = [(name, text(k, s)) for name, s in known.items() for k in range(100, 150)]
    models.calibrate(clean + [("aa", text(k, other)) for k in range(3)])

    def accepted(content):
        found = char_models.letters(content)
        return models.judge(models.score_words(found).sum(axis=0), sum(map(len, found)) + len(found))[3]

    assert all(accepted(text(k, s)) for s in known.values() for k in range(200, 250))
    assert not any(accepted(text(k, other)) for k in range(200, 250))


def test_quality_follows_the_labels(bilingual, documents):
    model = compression_classifier.train(bilingual.where("doc_id < 150"), bilingual)
    found = compression_classifier.classify(bilingual.where("doc_id >= 150"), model).join(bilingual, "doc_id")
    assert found.where("predicted != quality").count() == 0
    scores = compression_classifier.classify(documents, model)
    assert scores.where("score between 0 and 1").count() == documents.count()
    blank = compression_classifier.train(bilingual, bilingual.limit(0))
    assert compression_classifier.classify(documents, blank).count() == documents.count()


def _plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_text_measures():
    texts = [None, "", " \n ", "a | b\né # x\na | b\n\n", prose(1), prose(1) + "\n" + prose(1), "a b " * 50, "x\xa0y\x1cz"]
    for text in texts:
        expected = _plain_measures(text)
        assert host_rules.measure(text) == (expected if expected[0] else (0,) * 6)


def test_bad_hosts_take_their_documents_along(spark, documents):
    rows = [(k, prose(k) if k % 10 == 0 or k >= 100 else "short", "bad" if k < 100 else "good") for k in range(200)]
    found = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(100, 200))
    odd = host_rules.judge(documents)
    assert odd.count() == documents.count()
    assert odd.where("doc_id in (5, 6, 7, 8) and kept").count() == 0
    assert host_rules.judge(documents.limit(0)).count() == 0


def test_url_rules(spark):
    urls = {
        "http://a.example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://EXAMPLE.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.com/fr/": ("notexample.com", "/fr/", "com/fr/", "allow"),
        "http://x.com/FR/": ("x.com", "/FR/", None, "allow"),
        "http://m.casino-win.example.net/": ("m.casino-win.example.net", "/", None, "block"),
        "http://casinos.example.net": ("casinos.example.net", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_rules.judge_urls(pages, SITE_RULES + url_rules.BLOCKED_WORDS).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())


def test_archives_are_whole_and_reproducible(spark):
    body = "<p>" + "text " * 300
    rows = [(k, f"http://x/{k} a", body if k % 5 == 0 else f"{k}" * k) for k in range(60)] + [(60, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = []
    for parts in (1, 7):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        manifest = warc.write_warc(pages.repartition(parts), folder, shard_bytes=10_000, roll_bytes=2_000)
        written.append({r.name: open(os.path.join(folder, r.name), "rb").read() for r in manifest.collect()})
    assert written[0] == written[1] and len(written[0]) > 3
    assert b"".join(map(gzip.decompress, written[0].values())).count(b"WARC/1.1\r\n") == 61
    for row in warc.read_warc(manifest, folder).collect():
        html = (rows[row.page_id][2] or "").encode()
        revisit = row.page_id % 5 == 0 and row.page_id < 55
        assert (row.payload_bytes, row.record_type) == (len(html), "revisit" if revisit else "response")
        assert row.refers_to == (55 if revisit else None)
        assert revisit or row.payload == html
    empty = warc.write_warc(pages.limit(0), folder + "/empty")
    assert warc.read_warc(empty, folder + "/empty").count() == 0


def test_mixing_reaches_the_targets(spark, documents):
    rows = [(k, "word " * (k % 7 + 1), "en" if k % 3 else "de", "big" if k % 5 else "small") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"general": 1.0}}
    targets = {c: spark.createDataFrame(list(s.items()), f"{c} string, share double") for c, s in shares.items()}
    mixed = source_mixing.mix(frame, targets=targets).cache()
    for column, wanted in shares.items():
        mass = {r[0]: r[1] for r in mixed.groupBy(column).agg(F.sum(F.col("tokens") * F.col("probability"))).collect()}
        assert {k: v / sum(mass.values()) for k, v in mass.items()} == pytest.approx(wanted, rel=0.01)
    drawn = mixed.where("selected").count() / mixed.agg(F.sum("probability")).first()[0]
    assert drawn == pytest.approx(1, abs=0.1)
    assert source_mixing.mix(documents).where("probability between 0 and 1").count() == documents.count()
    assert source_mixing.mix(documents.limit(0)).count() == 0
