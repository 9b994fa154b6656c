"""Scores how toxic a text is with a weighted word list that is learned from labelled texts.

Texts are folded first, so look-alike letters and digits in place of letters do
not hide a word. One Aho-Corasick automaton finds all listed words and all
exception phrases, in which a listed word is harmless. The weights of what
remains are added up and divided by the length of the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Cyrillic and Greek letters that look like Latin ones, and digits and signs that stand for letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁαβεικνορτυχ", "abekmhopctyxijsdabeiknoptux", strict=True))
STAND_INS = dict(zip("013457@$", "oieastas", strict=True))
_FOLD = str.maketrans(LOOK_ALIKES | STAND_INS)
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> list[str]:
    """Lower-cased words with look-alikes and stand-ins replaced."""
    return _WORD.findall(text.lower().translate(_FOLD))


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, harmless phrases, and the line that turns a density into a probability."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    offset: float = -1.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds listed words and phrases as whole words; a phrase takes back its word's weight."""
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word} ", weight)
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", -max(self.weights.get(w, 0.0) for w in phrase.split()))
        found.make_automaton()
        return found


def density(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Weight of the listed words in a text over the root of its length in words."""
    words = fold(text or "")
    if not words or not len(automaton):
        return 0.0
    total = sum(weight for _, weight in automaton.iter(f" {' '.join(words)} "))
    return max(total, 0.0) / math.sqrt(len(words))


@F.pandas_udf(ArrayType(StringType()))
def _distinct_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(set(fold(t or ""))))


def _phrases(weights: dict[str, float]):
    @F.pandas_udf(ArrayType(StringType()))
    def around(texts: pd.Series) -> pd.Series:
        def pairs(text: str | None) -> list[str]:
            words = fold(text or "")
            return sorted({f"{a} {b}" for a, b in zip(words, words[1:]) if a in weights or b in weights})

        return texts.map(pairs)

    return around


def _log_odds(sample: DataFrame, terms: Column, least: int) -> pd.DataFrame:
    """Terms of at least ``least`` different texts with the log odds that a text that has them is toxic."""
    n_toxic, n_clean = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = sample.select("toxic", F.explode(terms).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    odds = F.log((F.col("bad") + 0.5) / (F.lit(n_toxic or 0) + 1)) - F.log((F.col("good") + 0.5) / (F.lit(n_clean or 0) + 1))
    return counts.where(F.col("bad") + F.col("good") >= least).select("term", odds.alias("odds"), "bad").orderBy(
        F.desc(F.col("odds") * F.sqrt("bad")), "term"
    )


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a light pull to zero."""
    features, solution = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ solution, -30, 30)))
        gradient = features.T @ (p - y) + 1e-2 * solution
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        solution = solution - np.linalg.solve(curvature, gradient)
    return float(solution[0]), float(solution[1])


def train(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, list_size: int = 500, least_texts: int = 8
) -> ToxicityModel:
    """Learns from the texts of at most ``sample_rows`` labelled ids, picked by a hash of the id.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1; the larger counts if they differ). Ids without a label or text are left
    out, and equal texts count once. A word is listed if it occurs in ``least_texts``
    texts and mostly in toxic ones; at most ``list_size`` words and as many exception
    phrases are kept. Without such words every text later scores below one half.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy(F.xxhash64("text").alias("text_hash")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    sample = sample.checkpoint()
    words = _log_odds(sample, _distinct_words("text"), least_texts).where("odds > 2").limit(list_size).toPandas()
    weights = dict(zip(words.term, words.odds, strict=True))
    if not weights:
        return ToxicityModel({})
    phrases = _log_odds(sample, _phrases(weights)("text"), least_texts).where("odds < 0").limit(list_size).toPandas()
    model = ToxicityModel(weights, frozenset(phrases.term))
    seen = sample.select("toxic", _density(model)("text").alias("density")).toPandas()
    return ToxicityModel(weights, model.exceptions, *_fit_line(seen.density.to_numpy(float), seen.toxic.to_numpy(float)))


def _density(model: ToxicityModel):
    @F.pandas_udf("double")
    def measure(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in series:
            yield pd.Series([density(t, automaton) for t in texts], dtype=float)

    return measure


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic. Null and empty texts score as texts without listed words."""
    line = F.lit(model.slope) * _density(model)(text) + F.lit(model.offset)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-line))
