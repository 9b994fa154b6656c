"""Finds phrases of two to four words that occur together more often than apart.

A phrase is worth its occurrences relative to those of its two parts, at the cut
where that is least. Counts grow word by word: a phrase is counted only if both phrases
that are one word shorter occur often enough. That is looked up in a bitmap of fixed
size. A phrase that the bitmap lets through by mistake is counted like any other and
then found to be rare, so results are exact.

The last word is added best first. A phrase that begins with a given prefix occurs at most
as often as the prefix, which bounds its score. Prefixes with the highest bounds are
grown first, and growth ends when no prefix left can reach the score of the last phrase that
a language's list has room for.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LONGEST = 4
_FRONTIER = 20_000  # prefixes of a language that are grown in one pass over the texts
_PARTS = 64  # of a language that are sorted side by side
_BITS = 1 << 26
_FACTOR = 1_000_003
_BLOCK = 8 << 20  # bytes of text that are counted together

_BREAK = b"\xff"  # occurs in no UTF-8 text
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 255 if c in b".,;:!?\n\v\f\r" else c for c in range(256))


def _place(lang: Column, phrase: Column) -> Column:
    """A phrase's place in the bitmap."""
    add = lambda place, word: (place * _FACTOR + F.crc32(word.cast("binary"))) % _BITS
    return F.aggregate(F.split(phrase, " "), F.crc32(lang.cast("binary")) % _BITS, add)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Marks the places of all phrases; it takes 8 MB, however many they are."""
    places = phrases.select((_place(F.col("lang"), F.col("phrase")) + 1).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")))
    bits = np.zeros((_BITS // 32768, 4096), np.uint8)
    for part, marked in parts.toLocalIterator():
        bits[part - 1] = np.frombuffer(marked, np.uint8)
    return bits.ravel()


def _marked(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _count_block(lang: str, texts: list[bytes], size: int, shorter: np.ndarray | None, around: np.ndarray | None) -> pa.RecordBatch:
    """Counts the phrases of some texts of one language."""
    tokens = (b" " + _BREAK + b" ").join(texts).translate(_FOLD).replace(_BREAK, b" " + _BREAK + b" ").split()
    coded = pa.array([_BREAK, *tokens], pa.binary()).dictionary_encode()
    codes, words = coded.indices.to_numpy().astype(np.int64)[1:], coded.dictionary
    starts = np.arange(len(codes) - size + 1)
    for i in range(size):
        starts = starts[codes[starts + i] != 0]
    if shorter is not None:
        hashes = np.fromiter((crc32(w) for w in words.to_pylist()), np.int64, len(words))

        def places(begin: np.ndarray) -> np.ndarray:
            place = np.full(len(begin), crc32(lang.encode()) % _BITS)
            for i in range(size - 1):
                place = (place * _FACTOR + hashes[codes[begin + i]]) % _BITS
            return place

        starts = starts[_marked(shorter, places(starts))]
        starts = starts[_marked(shorter, places(starts + 1))]
        if around is not None:
            starts = starts[_marked(around, places(starts)) | _marked(around, places(starts + 1))]
    total = int((codes != 0).sum())
    key = codes[starts]
    for i in range(1, size):
        key = np.unique(key, return_inverse=True)[1] if i > 1 else key
        key = key * len(words) + codes[starts + i]
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    parts = [words.take(pa.array(codes[starts[first] + i])) for i in range(size)]
    phrases = pc.binary_join_element_wise(*parts, b" ").cast(pa.string()) if len(first) else pa.array([], pa.string())
    if size == 1:  # the empty phrase stands for all words
        phrases, n = pa.concat_arrays([phrases, pa.array([""])]), np.append(n, total)
    return pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()), "phrase": phrases, "n": pa.array(n, pa.int64())})


def _count(texts: DataFrame, size: int, least: int, shorter: np.ndarray | None = None, around: np.ndarray | None = None) -> DataFrame:
    """Counts the phrases of ``size`` words that occur ``least`` times per language.

    ``shorter`` marks the phrases that may be a part, and ``around`` those of which at least one must be a part.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_bytes = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                held[lang.as_py()].append(text.as_py())
                n_bytes += len(held[lang.as_py()][-1])
                if n_bytes >= _BLOCK:
                    yield from (_count_block(lang, some, size, shorter, around) for lang, some in held.items())
                    held, n_bytes = defaultdict(list), 0
        yield from (_count_block(lang, some, size, shorter, around) for lang, some in held.items())

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()


def _part(begin: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), begin, size), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds the counts ``l`` and ``r`` of both parts at the cut with the lowest ``score``, the first such cut on ties."""
    n_words = F.size(F.split("phrase", " "))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1)))
    cut = cut.select("lang", "phrase", "n", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, n_words).alias("right"))
    left, right = counts.toDF("lang", "left", "l"), counts.toDF("lang", "right", "r")
    score = F.expr("cast(2000000 as decimal(20, 0)) * cast(n as decimal(18, 0)) div (l + r)")
    lowest = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase").agg(
        F.first("n").alias("n"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )
    return lowest.select("lang", "phrase", "n", "cut.l", "cut.r", "cut.score")


def _surviving(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Drops phrases that mostly occur inside a longer one.

    One more word is enough to look at: whatever lies between a phrase and a longer one occurs at least as often as the longer one.
    """
    n_words = F.size(F.split("phrase", " "))
    inner = longer.select("lang", "n", F.explode(F.array(_part(1, n_words - 1), _part(2, n_words - 1))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = phrases.join(covered, ["lang", "phrase"], "left").where(f"most is null or 100 * most < {percent} * n")
    return kept.drop("most")


def _first(phrases: DataFrame, order: list[str | Column], most: int) -> DataFrame:
    """The first ``most`` phrases of each language, with their ``rank``.

    Parts of a language are cut to that number first, so no task has to sort a whole language.
    """
    for parts in (_PARTS, 1):
        group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
        phrases = phrases.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= most)
    return phrases


def _highest(phrases: DataFrame, most: int) -> DataFrame:
    return _first(phrases, [F.desc("score"), F.desc("n"), "phrase"], most)


def _grown_next(prefixes: DataFrame, highest: DataFrame, most: int) -> DataFrame:
    """The prefixes with the highest bounds that can still reach each language's last place."""
    last = highest.where(F.col("rank") == most).select("lang", F.col("score").alias("last"))
    able = prefixes.join(last, "lang", "left").where("last is null or bound >= last")
    return _first(able, [F.desc("bound"), "phrase"], _FRONTIER).select("lang", "phrase", "n")


def collocations(documents: DataFrame, most: int = 2000, least: int = 30, percent: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    Phrases lie between punctuation marks and line ends, and A-Z count as lower case. A phrase
    must occur ``least`` times. It is left out if a longer phrase occurs ``percent``
    percent as often or more. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of its parts, the number ``n`` of all words of the language, and ``score``, two million times ``a / (l + r)``.

    Ties go to the more frequent phrase, then to the first in byte order. Documents without a language are
    one language, ``und``. Null and empty texts have no phrases, repeated rows count each time, and
    an empty table gives an empty result. Other columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = _count(texts, 1, least)
    words, totals = counted.where("phrase <> ''"), counted.where("phrase = ''").select("lang", F.col("n").alias("n_words"))
    pairs = _count(texts, 2, least, _bitmap(words))
    triples = _count(texts, 3, least, _bitmap(pairs))
    counts, parts = words.union(pairs).union(triples), _bitmap(triples)
    highest = _highest(_surviving(_scored(pairs, counts), triples, percent), most).checkpoint()

    begun = triples.withColumn("first", _part(1, 1)).join(words.toDF("lang", "first", "n_first"), ["lang", "first"])
    bound = F.expr("cast(2000000 as decimal(20, 0)) * cast(n as decimal(18, 0)) div (n_first + n)")
    prefixes = begun.select("lang", "phrase", "n", bound.alias("bound")).checkpoint()
    while not (grown := _grown_next(prefixes, highest, most).checkpoint()).isEmpty():
        longer = _count(texts, LONGEST, least, parts, _bitmap(grown)).where("phrase <> ''")
        ours = longer.withColumn("prefix", _part(1, LONGEST - 1)).join(grown.toDF("lang", "prefix", "times"), ["lang", "prefix"], "left_semi")
        found = _surviving(_scored(grown, counts), longer, percent).union(_scored(ours.select("lang", "phrase", "n"), counts))
        highest = _highest(highest.drop("rank").union(found), most).checkpoint()
        prefixes = prefixes.join(grown, ["lang", "phrase"], "left_anti").checkpoint()
    return highest.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("n_words").alias("n"), "score"
    )
