"""Mixing documents so that sources, languages and topics reach target shares of the text.

Documents are added up in cells, one for each combination of source, language and topic.
Iterative proportional fitting rakes the cells' token weights to one marginal after the
other until all of them fit.  Documents are then drawn with a probability in proportion
to their cell's correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import chance, stored

#: Patterns that tell a document's topic, the first that fits; others are "general".
TOPICS = {
    "legal": r"(?i)licen[cs]ed|copyright|rights reserved",
    "contacts": r"[A-Za-z0-9]@[A-Za-z0-9]|[+]\d+ \(\d+\)",
    "tables": r" \| .* \| ",
}


def tempered(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Target shares in proportion to a power of the shares at hand; below 1 it evens them out."""
    shares = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    return shares.select(column, (F.col("share") / total).alias("share"))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001, most_rounds: int = 60
) -> DataFrame:
    """Add ``weight`` to cells with ``tokens``, so that weights sum to the target shares.

    ``targets`` gives for each column a table of its values and their ``share``.  Values
    without a target get none of the weight; null is a value like any other.  Ends when
    every share is within ``tolerance`` of its target, relatively, or after ``most_rounds``.
    """
    for column, target in targets.items():
        wanted = target.select(F.col(column).alias("value"), F.col("share").alias(f"{column}_share"))
        cells = cells.join(wanted, cells[column].eqNullSafe(wanted.value), "left").drop("value")
    shares = [F.coalesce(f"{column}_share", F.lit(0.0)).alias(f"{column}_share") for column in targets]
    start = F.col("tokens").cast("double").alias("weight")
    cells = stored(cells.select(*targets, "tokens", *shares, start), "cells")
    for _ in range(most_rounds):
        worst = 0.0
        for column in targets:
            share, total = F.col(f"{column}_share"), F.col("sum")
            sums = cells.groupBy(F.col(column).alias("value")).agg(
                F.sum("weight").alias("sum"), F.first(f"{column}_share").alias("wanted")
            )
            sums = stored(sums, "marginals")
            off = F.when(F.col("wanted") > 0, F.abs(total / F.col("wanted") - 1))
            worst = max(worst, sums.agg(F.max(off)).first()[0] or 0.0)
            raked = F.when(total > 0, F.col("weight") * share / total).otherwise(0.0)
            cells = cells.join(sums.drop("wanted"), cells[column].eqNullSafe(sums.value))
            cells = stored(cells.withColumn("weight", raked).drop("value", "sum"), "cells")
        if worst <= tolerance:
            break
    return cells.select(*targets, "tokens", "weight")


def topic_of(text: str) -> Column:
    """The first topic whose pattern occurs in the text; "general" without any or without text."""
    topic = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(F.col(text).rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def mix(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    language: str = "lang",
    exponent: float = 0.9,
    seed: int = 0,
    targets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Add ``topic``, ``tokens``, ``probability`` and ``selected`` to every document.

    ``targets`` gives tables of ``source``, ``lang`` and ``topic`` values with the
    ``share`` of tokens each shall have; without them, each value's share at hand is
    raised to ``exponent``, which lifts small ones.  The cell that has to grow most is
    drawn whole and the others in proportion, so the expected shares are the targets.
    A token is taken as four bytes.  Null sources and languages are values of their own;
    null and empty texts weigh one token.  The draw depends on ``key`` and ``seed`` only:
    repeated rows are drawn together.  Input columns with the added names are replaced.
    """
    added = {"topic": topic_of(text), "tokens": F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4))}
    outputs = {*added, "probability", "selected", "cell_source", "cell_lang", "cell_topic"}
    documents = documents.drop(*(c for c in documents.columns if c.lower() in outputs))
    known = documents.withColumns(added)
    cells = stored(
        known.groupBy(F.col(source).alias("source"), F.col(language).alias("lang"), "topic").agg(F.sum("tokens").alias("tokens")),
        "cells",
    )
    columns = ("source", "lang", "topic")
    raked = rake(cells, targets or {c: tempered(cells, c, exponent) for c in columns})
    ratio = F.col("weight") / F.col("tokens")
    highest = raked.agg(F.max(ratio)).first()[0] or 1.0
    chances = stored(
        raked.select(*(F.col(c).alias(f"cell_{c}") for c in columns), F.least(F.lit(1.0), ratio / highest).alias("probability")),
        "chances",
    )
    same = F.col(source).eqNullSafe(F.col("cell_source")) & F.col(language).eqNullSafe(F.col("cell_lang"))
    return (
        known.join(chances, same & (F.col("topic") == F.col("cell_topic")), "left")
        .drop("cell_source", "cell_lang", "cell_topic")
        .withColumn("selected", chance(key, seed=seed) < F.col("probability"))
    )
