"""Language identification with character language models.

One interpolated Kneser-Ney model per language predicts each character of a word
from the characters before it.  All models share sorted arrays of hashed n-grams,
with one column of log-probabilities per language.  A text gets the language with
the lowest cross-entropy per character, unless even that is out of the range seen
in known texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import class_sample
from ledgerloom.llm.text_units import forget, map_batches

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Words whose scores a task keeps from one batch to the next.
REMEMBERED = 1 << 17
#: The share of known texts that set the limit for rejection, and how many a language needs for its own.
USUAL = 0.9
ENOUGH = 20
_PRIME = np.uint64(0x100000001B3)


def letters(text: str | None) -> list[str]:
    """The lower-case letter runs of a text; none if it has no letter."""
    words = WORD.findall(text.lower()) if text else []
    return words if any(c.isalpha() for w in words for c in w) else []


def _hashed(grams: list[str]) -> np.ndarray:
    """Hashes of n-grams of one length, as ``_rolling`` gives them."""
    codes = np.array([[ord(c) for c in g] for g in grams], dtype=np.uint64)
    codes = codes.reshape(len(grams), len(grams[0]) if grams else 0)
    out = np.zeros(len(grams), dtype=np.uint64)
    for k in range(codes.shape[1]):
        out = out * _PRIME + codes[:, k] + np.uint64(1)
    return out * np.uint64(0x9E3779B97F4A7C15)


class _Kneser:
    """Interpolated Kneser-Ney estimates of one language from its word counts."""

    def __init__(self, words: Counter[str], order: int, discount: float = 0.75):
        raw: list[Counter[str]] = [Counter() for _ in range(order + 1)]
        for word, count in words.items():
            padded = f" {word} "
            for end in range(2, len(padded) + 1):
                for n in range(1, min(order, end) + 1):
                    raw[n][padded[end - n : end]] += count
        # Below the top order an n-gram counts once for each character found before
        # it; at the start of a word nothing comes before, so plain counts stay.
        self.counts = raw
        for n in range(1, order):
            left = Counter(gram[1:] for gram in raw[n + 1])
            self.counts[n] = Counter({g: left[g] if g in left else c for g, c in raw[n].items()})
        self.discount = discount
        self.total: dict[str, int] = defaultdict(int)
        self.kinds: dict[str, int] = defaultdict(int)
        for n in range(1, order + 1):
            for gram, count in self.counts[n].items():
                self.total[gram[:-1]] += count
                self.kinds[gram[:-1]] += 1

    def left_over(self, context: str) -> float:
        """The share of a context's probability that goes to shorter contexts."""
        total = self.total.get(context, 0)
        return self.discount * self.kinds[context] / total if total else 1.0

    def probability(self, gram: str, unseen: float) -> float:
        """Probability of the last character after the ones before it."""
        if not gram:
            return unseen
        total = self.total.get(gram[:-1], 0)
        own = max(self.counts[len(gram)].get(gram, 0) - self.discount, 0) / total if total else 0.0
        return own + self.left_over(gram[:-1]) * self.probability(gram[1:], unseen)


class LanguageModels:
    """The models of all languages, with the limits for rejection and the scale of the score."""

    def __init__(self, words: dict[str, Counter[str]], order: int = 4, alphabet: int = 10_000):
        self.languages, self.order = sorted(words), order
        models = [_Kneser(words[language], order) for language in self.languages]
        self.unseen = 1.0 / alphabet
        self.grams, self.backoffs = [], []
        for n in range(1, order + 1):
            grams = sorted(set().union(*(m.counts[n] for m in models)))
            values = [[np.log(m.probability(g, self.unseen)) for m in models] for g in grams]
            self.grams.append(self._sorted(grams, values))
            contexts = sorted({g[:-1] for g in grams})
            shares = [[np.log(m.left_over(c)) for m in models] for c in contexts]
            self.backoffs.append(self._sorted(contexts, shares))
        self.scale, self.middle, self.limits = 1.0, 0.0, np.full(len(self.languages), np.inf)

    def _sorted(self, grams: list[str], values: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hashed(grams)
        by_hash = np.argsort(hashes)
        table = np.array(values, dtype=np.float32).reshape(len(grams), len(self.languages))
        return hashes[by_hash], table[by_hash]

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray):
        hashes, values = table
        if not len(hashes):
            return np.zeros(len(wanted), dtype=bool), values
        at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        found = hashes[at] == wanted
        return found, values[at[found]]

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word, its end included, under each language."""
        joined = "".join(f" {w} " for w in words)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
        starts = np.cumsum(sizes) - sizes
        offset = np.arange(len(codes)) - np.repeat(starts, sizes)
        rolling = [np.zeros(len(codes), dtype=np.uint64)]
        for n in range(1, self.order + 1):  # the hash of the n characters up to each place
            longer = np.zeros(len(codes), dtype=np.uint64)
            power = np.uint64(pow(int(_PRIME), n - 1, 1 << 64))
            longer[n - 1 :] = rolling[-1][n - 1 :] + (codes[: len(codes) - n + 1] + np.uint64(1)) * power
            rolling.append(longer)
        out = np.zeros((len(codes), len(self.languages)))
        left = np.flatnonzero(offset > 0)
        for n in range(self.order, 0, -1):
            due = left[offset[left] >= n - 1]
            found, values = self._find(self.grams[n - 1], rolling[n][due] * np.uint64(0x9E3779B97F4A7C15))
            out[due[found]] += values
            missed = due[~found]
            known, shares = self._find(
                self.backoffs[n - 1], rolling[n - 1][missed - 1] * np.uint64(0x9E3779B97F4A7C15)
            )
            out[missed[known]] += shares
            left = np.concatenate([left[offset[left] < n - 1], missed])
        out[left] += np.log(self.unseen)
        return np.add.reduceat(out, starts, axis=0) if len(words) else np.zeros((0, out.shape[1]))

    def judge(self, total: np.ndarray, characters: int) -> tuple[str, float, float, bool]:
        """Language, score, cross-entropy per character and whether it is accepted."""
        best = int(np.argmax(total))
        entropy = -float(total[best]) / characters
        score = 1.0 / float(np.exp((total - total[best]) * self.scale).sum())
        accepted = self._surprise(entropy, characters) <= self.limits[best]
        return self.languages[best], score, entropy, bool(accepted)

    def _surprise(self, entropy, characters):
        """How far above the usual a cross-entropy lies, with more room for short texts.

        Beyond 100 characters more text gives no more certainty, as the words of a
        text are alike.
        """
        return (entropy - self.middle) * np.sqrt(np.minimum(characters, 100))

    def calibrate(self, texts: list[tuple[str, str]]) -> None:
        """Fit the score's scale and the rejection limits on texts the models have not seen.

        A text may be half as surprising again as nine in ten known ones of its language.
        The rest do not count, as a few of the known texts may be junk or mislabelled.
        """
        totals, sizes, right = [], [], []
        for language, text in texts:
            if (words := letters(text)) and language in self.languages:
                totals.append(self.score_words(words).sum(axis=0))
                sizes.append(sum(map(len, words)) + len(words))
                right.append(self.languages.index(language))
        if not totals:
            return
        total, size, truth = np.array(totals), np.array(sizes), np.array(right)
        entropy = -total.max(axis=1) / size
        self.middle = float(np.median(entropy))
        surprise = self._surprise(entropy, size)
        for k in range(len(self.languages)):
            own = surprise[truth == k]
            usual = np.quantile(own if len(own) >= ENOUGH else surprise, USUAL)
            self.limits[k] = max(5.0, 1.5 * float(usual))
        losses = {}
        for scale in 2.0 ** np.arange(-8, 1):
            logits = (total - total.max(axis=1, keepdims=True)) * scale
            chosen = logits[np.arange(len(truth)), truth] - np.log(np.exp(logits).sum(axis=1))
            losses[float(scale)] = -chosen.mean()
        self.scale = min(losses, key=losses.get)


def train(
    documents: DataFrame,
    language: str = "lang",
    text: str = "text",
    key: str = "doc_id",
    rows: int = 400,
    longest: int = 50_000,
) -> LanguageModels:
    """Learn from about ``rows`` texts per language of at most ``longest`` characters.

    Both bounds keep the sample small enough for the driver.  Three quarters of it
    fit the models, the rest calibrates them.  Rows without text or language are
    left out; with no rows at all, every text is undetermined.
    """
    usable = documents.where(F.length(text) <= longest)
    sample = class_sample(usable, language, key, rows).select(language, text, key).collect()
    sample.sort(key=lambda row: (row[0], row[2], row[1]))
    words: dict[str, Counter[str]] = defaultdict(Counter)
    for k, (name, content, _) in enumerate(sample):
        if k % 4 or name not in words:
            words[name].update(letters(content))
    models = LanguageModels(dict(words))
    models.calibrate([(name, content) for name, content, _ in sample[::4]])
    return models


def identify(
    documents: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: ``key``, ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted``.

    A text that is null or has no letter is undetermined, with score 0, and not
    accepted.  Whole texts count.  Ties go to the first language by name; repeated
    rows are judged each; other columns are left behind.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def task():
        forget()
        known = shared.value
        rows: dict[str, int] = {}
        scores = np.zeros((0, len(known.languages)))

        def batch(documents: pa.RecordBatch) -> dict:
            nonlocal scores
            texts = [letters(t) for t in documents.column(1).to_pylist()]
            fresh = list(dict.fromkeys(w for words in texts for w in words if w not in rows))
            rows.update(zip(fresh, range(len(rows), len(rows) + len(fresh)), strict=True))
            if fresh and known.languages:
                scores = np.concatenate([scores, known.score_words(fresh)])
            out = []
            for words in texts:
                if not words or not known.languages:
                    out.append((UNDETERMINED, 0.0, None, False))
                    continue
                total = scores[[rows[w] for w in words]].sum(axis=0)
                out.append(known.judge(total, sum(map(len, words)) + len(words)))
            if len(rows) > REMEMBERED:  # frequent words come early, so the newest can go
                for word in fresh:
                    del rows[word]
                scores = scores[: len(rows)]
            names = ("lang_pred", "score", "cross_entropy", "accepted")
            return {key: documents.column(0)} | dict(zip(names, map(list, zip(*out)), strict=True))

        return batch

    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, lang_pred string, score double, cross_entropy double, accepted boolean"
    return map_batches(documents, [key, text], schema, task)
