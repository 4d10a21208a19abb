"""A quality classifier that compares compressed sizes.

One zstandard dictionary is built from good labelled texts and one from bad ones.
A text that shrinks more with the good dictionary resembles the good texts.  The
difference, as a share of the text's size, becomes a calibrated score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import class_sample
from ledgerloom.llm.text_units import map_batches

#: A dictionary helps at the start of a text only, so whole texts are compressed in
#: parts of this many bytes, each on its own.
PART = 1024


def parts(text: str | None) -> list[bytes]:
    raw = (text or "").encode()
    return [raw[i : i + PART] for i in range(0, len(raw), PART)]


class CompressionModel:
    """Two dictionaries and the logistic curve from size difference to score."""

    def __init__(self, good: list[str], bad: list[str], size: int = 256 << 10, level: int = 3):
        self.level, self.slope, self.offset = level, 20.0, 0.0
        self.dictionaries = [self._dictionary(texts, size) for texts in (good, bad)]
        self._open()

    @staticmethod
    def _dictionary(texts: list[str], size: int) -> bytes:
        samples = [p for t in texts for p in parts(t)]
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:  # too little text to train on: the text itself serves
            return b"".join(samples)[-size:]

    def _open(self) -> None:
        self._compressors = [
            zstandard.ZstdCompressor(
                level=self.level,
                dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                write_content_size=False,
                write_dict_id=False,
            )
            for d in self.dictionaries
        ]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def difference(self, text: str | None) -> float:
        """How much smaller the good dictionary makes a text, as a share of its bytes."""
        pieces = parts(text)
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        return (bad - good) / max(1, sum(map(len, pieces)))

    def score(self, text: str | None) -> float:
        """The probability, 0 to 1, that a text would be labelled good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -500, 500))))

    def calibrate(
        self, texts: list[str], labels: list[int], good_share: float = 0.5, ridge: float = 1e-3
    ) -> None:
        """Fit the logistic curve by Newton steps, as if ``good_share`` of the texts were good."""
        y = np.array(labels, dtype=float)
        if not 0 < y.sum() < len(y):
            return
        x = np.column_stack([[self.difference(t) for t in texts], np.ones(len(y))])
        x[:, 0] *= 100  # per cent, so that both weights are of one order
        weight = np.where(y == 1, good_share / y.sum(), (1 - good_share) / (len(y) - y.sum()))
        beta = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            gradient = x.T @ (weight * (y - p)) - ridge * beta
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
            step = np.linalg.solve(bend, gradient)
            beta += step
            if np.abs(step).max() < 1e-8:
                break
        self.slope, self.offset = float(beta[0] * 100), float(beta[1])


def train(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows: int = 1500,
    longest: int = 50_000,
) -> CompressionModel:
    """Learn from about ``rows`` texts of each label (1 good, 0 bad) of at most ``longest`` characters.

    Both bounds keep the sample small enough for the driver.  Two thirds of it build
    the dictionaries, the rest fits the curve.  Null labels and texts are left out;
    without any label the score is 0.5 for every text.
    """
    labels = labels.where(F.col(label).isin(0, 1))
    good_share = labels.agg(F.avg(label)).first()[0]
    chosen = class_sample(labels, label, key, rows)
    chosen = F.broadcast(chosen.select(F.col(key).alias("labelled"), F.col(label).alias("good")))
    sample = (
        documents.where(F.length(text) <= longest)
        .join(chosen, F.col(key) == F.col("labelled"))
        .select("labelled", "good", F.col(text).alias("content"))
        .collect()
    )
    sample.sort()
    builds = [row for k, row in enumerate(sample) if k % 3]
    fits = sample[::3]
    model = CompressionModel(
        [r.content for r in builds if r.good == 1], [r.content for r in builds if r.good == 0]
    )
    if good_share is not None:
        model.calibrate([r.content for r in fits], [r.good for r in fits], good_share)
    return model


def classify(
    documents: DataFrame, model: CompressionModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: ``key``, ``score`` and ``predicted`` (1 if the score is at least 0.5).

    Null and empty texts get the score of no difference.  Repeated rows are scored
    each; other columns are left behind.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def task():
        known = shared.value

        def batch(rows: pa.RecordBatch) -> dict:
            scores = [known.score(t) for t in rows.column(1).to_pylist()]
            return {key: rows.column(0), "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

        return batch

    kind = documents.schema[key].dataType.simpleString()
    return map_batches(documents, [key, text], f"`{key}` {kind}, score double, predicted int", task)
