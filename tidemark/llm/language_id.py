"""Predicts the language of a text with a string kernel.

The kernel compares which character n-grams of one to four letters two texts
have in common, whatever their counts (a blended spectrum of presences),
divided by the size of both sets. A sample of labelled texts trains one ridge
regression per language in the space that a few landmark texts span (Nyström).
Scoring a batch is a matrix product of its presences with the folded landmarks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.window import Window

BITS = 15  # n-grams are hashed to 2**BITS presences
LONGEST = 4
UNDETERMINED = "und"

_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")  # also matches signs such as ½
_PIECE = 1 << 20  # characters of a text that are in memory as codes at once


def has_letter(text: str) -> bool:
    """Whether a text holds a letter of any script."""
    return any(found[0].isalpha() for found in _LETTER_OR_NUMBER.finditer(text))


def presences(text: str) -> np.ndarray:
    """A vector with 1 for each hashed n-gram that occurs in the lower-cased text."""
    found = np.zeros(1 << BITS, np.float32)
    for start in range(0, len(text), _PIECE):
        piece = text[max(0, start - LONGEST + 1) : start + _PIECE].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST, len(codes))):
            grams = grams[: len(codes) - n] * np.uint32(1_000_003) + codes[n:] + np.uint32(1)
            found[(grams * np.uint32(2_654_435_761)) >> np.uint32(32 - BITS)] = 1
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the weight of each presence for each of them."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language; about 1 for the text's own language."""
        x = np.stack([presences(t) for t in texts])
        norm = np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
        return x @ self.weights / norm


def fit(x: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Kernel ridge regression on presence vectors, one against the rest for each label.

    Vectors may come as bytes; a few at a time become fractions, so that these never are in memory for all texts.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    unit = lambda rows: rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1).astype(np.float32))
    chosen = unit(x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    to_space = vectors[:, kept] / np.sqrt(values[kept])
    z = np.concatenate([unit(x[i : i + landmarks]) @ chosen.T for i in range(0, len(x), landmarks)]) @ to_space
    y = np.array([[label == language for language in languages] for label in labels], np.float64)
    balance = (1 / y.sum(axis=0))[[languages.index(label) for label in labels]] * len(y) / len(languages)
    solved = np.linalg.solve((z * balance[:, None]).T @ z + ridge * np.eye(z.shape[1]), (z * balance[:, None]).T @ y)
    return LanguageModel(languages, (chosen.T @ (to_space @ solved)).astype(np.float32))


@F.pandas_udf(BinaryType())
def _packed_presences(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: np.packbits(presences(t) > 0).tobytes())


def train(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fits a model on at most ``per_language`` texts of each value of ``lang``.

    Rows without a text or language are left out. The texts are picked by a hash
    of their id, and only their presences (4 KB each) reach the driver. A frequent
    language is thinned out by that hash where its rows are, to about four times
    as many as are needed. Of rows that share an id and language one is used.
    """
    usable = labelled.where("text is not null and lang is not null")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    limits = usable.groupBy("lang").agg((F.lit(4.0 * per_language * (1 << 40)) / F.count("*")).alias("limit"))
    few = usable.select("doc_id", "lang").join(F.broadcast(limits), "lang").where(drawn < F.col("limit")).select("doc_id", "lang").distinct()
    by_hash = Window.partitionBy("lang").orderBy(drawn, "doc_id")
    picked = few.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= per_language)
    sample = usable.join(F.broadcast(picked.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
    sample = sample.select("doc_id", "lang", _packed_presences("text").alias("bits")).dropDuplicates(["doc_id", "lang"])
    rows = sample.toPandas().sort_values(["lang", "doc_id"])
    bits = np.frombuffer(b"".join(rows.bits), np.uint8).reshape(len(rows), (1 << BITS) // 8)
    order = np.random.default_rng(0).permutation(len(rows))
    return fit(np.unpackbits(bits[order], axis=1), [rows.lang.iloc[i] for i in order])


def language(text: Column, model: LanguageModel, batch: int = 64) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letter get ``und`` with score 0, as does every
    text when the model has learned no language. Ties go to the first language.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            best, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            readable = [i for i, t in enumerate(texts) if model.languages and t and has_letter(t)]
            for start in range(0, len(readable), batch):
                at = readable[start : start + batch]
                scores = model.score([texts.iloc[i] for i in at])
                best[at] = np.array(model.languages, object)[scores.argmax(axis=1)]
                score[at] = scores.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"lang_pred": best, "score": score})

    return predict(text)
