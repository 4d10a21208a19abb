"""Passages of a benchmark inside documents, found by winnowed fingerprints.

Words are runs of digits, letters a-z (after lower-casing A-Z) and characters beyond ASCII.
A passage is any ``SPAN`` consecutive words of a benchmark item, or the whole of a shorter
item.  Every run of a passage's length is represented by the smallest hash among the
word n-grams inside it.  Neighbouring runs mostly share their smallest hash, so a text has
few fingerprints, while two equal runs always have the same one: no shared passage is
missed.  Fingerprints only choose where to look; a hit is extended to the whole run and
its words are compared.

Everything is a DataFrame expression.  Only fingerprints are matched for all documents;
texts are looked at again only where one matched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored

#: Words of a passage.
SPAN = 10
#: What stands between words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Beyond this many matched fingerprints, a document's runs are all compared instead of
#: being looked up in the list of matches one by one.
LISTED = 1000


def words_of(text: Column) -> Column:
    """The words of a text as an array; null for a null text."""
    return F.array_remove(F.split(text, GAP), "")


def _ahead(array: str, i: Column, steps: int) -> Column:
    return F.get(array, i + steps)


def with_fingerprints(frame: DataFrame, spans: list[int]) -> DataFrame:
    """Turn ``text`` into ``words`` and, for each length of run, the array ``prints_<length>``.

    The arrays hold a fingerprint for each run of that many words, in order: the smallest
    hash of the n-grams inside it.  An n-gram is half as long as the run.
    """
    kept = [name for name in frame.columns if name != "text"]
    frame = frame.select(*kept, words_of(F.translate("text", UPPER, LOWER)).alias("words"))
    frame = frame.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))

    def grams(size: int):
        # Shifts make the order of words count.
        others = range(1, size)
        return lambda h, i: reduce(Column.bitwiseXOR, (F.shiftleft(_ahead("hashes", i, k), k) for k in others), h)

    def smallest(name: str, width: int):
        return lambda g, i: F.least(g, *(_ahead(name, i, k) for k in range(1, width))) if width > 1 else g

    sizes = {span: (span + 1) // 2 for span in spans}
    frame = frame.select("*", *(F.transform("hashes", grams(n)).alias(f"grams_{s}") for s, n in sizes.items()))
    runs = {span: F.greatest(F.lit(0), F.size("words") - (span - 1)) for span in spans}
    return frame.select(
        *kept,
        "words",
        *(
            F.slice(F.transform(f"grams_{s}", smallest(f"grams_{s}", s - n + 1)), F.lit(1), runs[s]).alias(f"prints_{s}")
            for s, n in sizes.items()
        ),
    )


def run_text(start: Column, span: int) -> Column:
    return F.array_join(F.slice("words", start, span), " ")


def _passage(span: int):
    return lambda p, i: F.struct(p.alias("print"), run_text(i + 1, span).alias("passage"))


def passages(benchmark: DataFrame, item: str, text: str) -> tuple[DataFrame, list[int]]:
    """Every distinct passage with its fingerprint and the items that hold it, and the lengths that occur.

    ``holders`` are the sorted ids as strings, ``holder_set`` a digest of them.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    span = F.least(F.lit(SPAN), F.size(words_of(F.col("text"))))
    items = stored(items.withColumn("span", span).where("span > 0"), "benchmark-items")
    # At most SPAN different lengths.
    spans = sorted(row.span for row in items.select("span").distinct().collect())
    made = items.selectExpr("item", "span", "0L AS print", "'' AS passage").limit(0)
    for span in spans:
        own = with_fingerprints(items.where(F.col("span") == span), [span])
        runs = F.transform(f"prints_{span}", _passage(span))
        made = made.union(own.select("item", "span", F.explode(runs).alias("run")).select("item", "span", "run.*"))
    held = made.groupBy("span", "print", "passage").agg(F.array_sort(F.collect_set("item")).alias("holders"))
    return stored(held.withColumn("holder_set", F.md5(F.to_json("holders"))), "passages"), spans


def matching_runs(span: int) -> Column:
    """The runs of ``span`` words whose fingerprint is in the array ``matched``: start, span and text."""
    prints = F.col(f"prints_{span}")
    is_matched = F.transform(
        prints, lambda p: (F.size("matched") > LISTED) | F.array_contains("matched", p)
    )
    starts = F.filter(F.transform(is_matched, lambda m, i: F.when(m, i + 1)), lambda i: i.isNotNull())
    return F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.lit(span).alias("span"), run_text(i, span).alias("passage"))
    )


def covered(spans: str) -> Column:
    """Number of words inside any of the runs ``(start, span)``."""
    start = F.struct(F.lit(0).alias("count"), F.lit(0).alias("upto"))

    def add(done: Column, run: Column) -> Column:
        end = run["start"] + run["span"]
        new = F.greatest(F.lit(0), end - F.greatest(run["start"], done["upto"]))
        return F.struct((done["count"] + new).alias("count"), F.greatest(end, done["upto"]).alias("upto"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["count"])


def listed_items(hits: DataFrame, held: DataFrame) -> DataFrame:
    """For each combination of ``holder_sets``: the number of items in them and a digest of their ids.

    Documents with the same passages share a combination, so the items of a passage that
    very many documents hold are put together once.
    """
    sets = held.select("holder_set", "holders").dropDuplicates(["holder_set"])
    members = hits.select("holder_sets").distinct().select("holder_sets", F.explode("holder_sets").alias("holder_set"))
    items = members.join(sets, "holder_set").select("holder_sets", F.explode_outer("holders").alias("item"))
    return items.groupBy("holder_sets").agg(F.array_sort(F.collect_set("item")).alias("items")).select(
        "holder_sets",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    )


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a passage, ``n_items`` the items whose
    passages occur; the digest is that of their ids, sorted as strings and joined by commas.
    A null text has no words.  Items without words hold no passage; one without an id marks
    words but is not listed.  Repeated documents are returned each, also with different texts
    under one key; other columns are left behind.
    """
    held, spans = passages(benchmark, item, item_text)
    texts = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    same = ["key", "version"]

    prints = F.array_distinct(F.concat(F.array().cast("array<bigint>"), *(F.col(f"prints_{s}") for s in spans)))
    found = (
        with_fingerprints(texts, spans)
        .select(*same, F.explode(prints).alias("print"))
        .join(held.select("print").distinct(), "print", "left_semi")
        .groupBy(*same)
        .agg(F.collect_set("print").alias("matched"))
    )
    # Read again only the documents with a match; keys can be null.
    found = found.select(F.col("key").alias("key_found"), F.col("version").alias("version_found"), "matched")
    is_found = F.col("key").eqNullSafe(F.col("key_found")) & (F.col("version") == F.col("version_found"))
    again = with_fingerprints(texts.join(found, is_found).select(*same, "matched", "text"), spans)

    nowhere = F.array().cast("array<struct<start:int,span:int,passage:string>>")
    hits = (
        again.select(*same, F.explode(F.concat(nowhere, *map(matching_runs, spans))).alias("run"))
        .select(*same, "run.*")
        .join(held.select("span", "passage", "holder_set"), ["span", "passage"])
        .groupBy(*same)
        .agg(
            F.collect_set(F.struct("start", "span")).alias("runs"),
            F.array_sort(F.collect_set("holder_set")).alias("holder_sets"),
        )
    )
    hits = stored(hits.select(*same, covered("runs").cast("long").alias("n_hit"), "holder_sets"), "hits")
    judged = hits.join(listed_items(hits, held), "holder_sets").drop("holder_sets")
    judged = judged.withColumnsRenamed({"key": "key_found", "version": "version_found"})
    zero = F.lit(0).cast("long")
    counted = texts.select(*same, F.greatest(zero, F.size(words_of(F.col("text")))).alias("n_words"))
    return counted.join(judged, is_found, "left").select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce("n_items", zero).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
