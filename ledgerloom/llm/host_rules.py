"""Quality rules judged by host.

Each document is measured against simple text rules.  Failures are added up by
host, each host's failure rate is shrunk towards the corpus with a beta prior
that the hosts themselves determine, and the verdict on the host is joined back
to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored
from ledgerloom.llm.text_units import hashed_words, window_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, "
    "n_dup_lines bigint, n_repeat_words bigint"
)


def repeated_words(hashes: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in a run of ``width`` words found twice or more."""
    if len(hashes) <= width:
        return 0
    windows = window_hashes(hashes, width)
    ordered = np.sort(windows)
    if not (again := ordered[1:][ordered[1:] == ordered[:-1]]).size:
        return 0
    repeated = np.isin(windows, again)
    edges = np.zeros(len(hashes) + 1, dtype=np.int32)
    edges[: len(windows)] += repeated
    edges[width : width + len(windows)] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The measures of one text, in the order of ``MEASURES``; null counts as empty."""
    raw = (text or "").encode()
    words, _ = hashed_words(raw)
    if not len(words):
        return 0, 0, 0, 0, 0, 0
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, SPACES))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(text: str) -> Column:
    """A struct of all measures of a text column, computed in Arrow batches."""
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def batches(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in columns:
            yield pd.DataFrame([measure(t) for t in column], columns=names)

    # Declared as not deterministic so that the planner computes the measures once.
    return F.pandas_udf(batches, MEASURES).asNondeterministic()(text)


def base_failed(measured: str = "measured") -> Column:
    """Too few words, or too many in repeated passages."""
    m = F.col(measured)
    return (m.n_words < MIN_WORDS) | (
        100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words
    )


def any_failed(measured: str = "measured") -> Column:
    """The failures that count against a host: also many symbols or repeated lines."""
    m = F.col(measured)
    return base_failed(measured) | (m.n_symbols > m.n_words) | (2 * m.n_dup_lines > m.n_lines)


def host_rates(documents: DataFrame, host: str, failed: Column) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk towards the corpus.

    The prior is Beta(m * k, (1 - m) * k) with m the corpus rate and k from the
    spread of the hosts' rates beyond what chance alone would give.  Documents
    without a host belong to none.
    """
    hosts = stored(
        documents.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("documents"), F.sum(failed.cast("long")).alias("failures")),
        "host-failures",
    )
    n = F.col("documents").cast("double")
    total, fails, squares, spread, count = hosts.agg(
        F.sum(n), F.sum("failures"), F.sum(n * n), F.sum(F.col("failures") * F.col("failures") / n), F.count("*")
    ).first()
    if not total:
        return hosts.withColumn("failure_rate", F.lit(None).cast("double"))
    mean = fails / total
    chance = mean * (1 - mean)
    room = total - squares / total
    between = (spread - total * mean * mean - (count - 1) * chance) / room if room > 0 else 0.0
    strength = min(1e6, max(1.0, chance / between - 1)) if between > 0 else 1e6
    rate = (F.col("failures") + mean * strength) / (n + strength)
    return hosts.withColumn("failure_rate", rate)


def judge(
    documents: DataFrame,
    host: str = "source",
    text: str = "text",
    max_rate: float = 0.5,
    columns: list[str] | None = None,
) -> DataFrame:
    """``columns`` (all, unless given) with ``measured``, ``base_failed``, ``host_failure_rate``, ``kept``.

    A document is kept unless it fails a base rule itself or its host's shrunk
    failure rate is above ``max_rate``.  A null or empty text fails; a document
    without a host is judged by its own text alone.  Repeated rows are judged each
    and count each.  Columns of the input with the names added here are replaced.
    """
    added = ("measured", "base_failed", "host_failure_rate", "kept", "judged_host")
    carried = [c for c in columns or documents.columns if c.lower() not in added]
    measured = documents.select(
        *(F.col(f"`{c}`") for c in carried), F.col(host).alias("judged_host"), measures(text).alias("measured")
    )
    # Measuring texts a second time costs less than writing all of them once more.
    if text not in carried:
        measured = stored(measured, "measured-documents")
    rates = stored(host_rates(measured, "judged_host", any_failed()), "host-rates").select(
        F.col("host").alias("judged_host"), F.col("failure_rate").alias("host_failure_rate")
    )
    on_good_host = F.coalesce("host_failure_rate", F.lit(0.0)) <= max_rate
    return (
        measured.join(rates, "judged_host", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & on_good_host)
        .drop("judged_host")
    )
