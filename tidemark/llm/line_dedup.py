"""Removes repeated and nearly repeated lines from a corpus.

Lines are compared in a normal form: lower-case letters and digits, with every
number written as 0; lines without either are compared by their symbols. Equal forms are one line. Different
forms are similar if few of their words have to be edited. Every similar pair
shares one of the rarest pairs of neighbouring words in both lines, so joining on
those finds them all; candidates are confirmed by the edit distance of their words.
Lines that share such a pair are first compared with one of them, which connects
most groups with one comparison for each line. Only lines that are then still in
different groups are compared with each other. Of each connected group the corpus
keeps one occurrence, the first by document and line number.
"""

from __future__ import annotations

from math import log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.components import connected
from tidemark.llm.text import let

UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*"
_CODES = 0xD000  # words are hashed to as many codes, each of which can be written as one letter
_MIDDLE = _CODES // 2  # codes are stored as their distance from here, in two bytes


def normal_form(line: Column) -> Column:
    """Lower-case words and zeros for numbers, separated by single spaces.

    A line of symbols only, such as a rule of dashes, is its own form without white space.
    """
    words = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " ")
    form = F.trim(F.regexp_replace(words, r"\p{N}+", "0"))
    return let(form, lambda f: F.when(f != "", f).otherwise(F.regexp_replace(line, r"[\p{Z}\p{C}]+", "")))


def words_of(form: Column) -> Column:
    """The words of a normal form; in scripts without spaces each letter is one."""
    apart = F.when(F.length(form) == F.octet_length(form), form).otherwise(F.regexp_replace(form, UNSPACED, " $0 "))
    return F.array_remove(F.split(apart, " +"), "")


def _lines(documents: DataFrame) -> DataFrame:
    """Lines that are not blank with their place, normal form and its hash."""
    rows = documents.where("text is not null").select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "raw")
    )
    rows = rows.select("doc", "line", normal_form(F.col("raw")).alias("form"))
    return rows.where("form <> ''").withColumn("form_hash", F.xxhash64("form"))


def _rarity(forms: DataFrame) -> Column:
    """An array with a number for each word code that grows with how often it occurs in the forms."""
    counts = dict(forms.select(F.explode("codes").alias("code")).groupBy("code").count().collect())
    return F.split(F.lit(",".join(str(round(1000 * log1p(counts.get(c - _MIDDLE, 0)))) for c in range(_CODES))), ",").cast("array<int>")


def _rare_neighbours(forms: DataFrame, percent: int) -> DataFrame:
    """Each form once for each of its rarest pairs of neighbouring words, as ``key``; two similar forms share one.

    An edit changes at most two pairs of neighbours. So two similar lines have so many in
    common that, in any fixed order of all pairs, one is among the first ``firsts`` of both.
    ``form`` has the hash of the form, its length ``n`` and a ``sketch`` of its words.
    """
    rarity = _rarity(forms)
    n = F.size("codes")
    firsts = F.expr(f"cast(2 * {100 - percent} * size(codes) div 100 + 1 as int)")

    def neighbours(i: Column) -> Column:
        one, two = F.get("codes", i) + F.lit(_MIDDLE), F.get("codes", i + 1) + F.lit(_MIDDLE)
        return F.shiftleft((F.get(rarity, one) + F.get(rarity, two)).cast("long"), 32) + F.shiftleft(one.cast("long"), 16) + two

    rare = F.slice(F.sort_array(F.transform(F.sequence(F.lit(0), n - 2), neighbours)), F.lit(1), firsts)
    # Each word flips a bit, so an edit flips at most two.
    sketch = F.aggregate("codes", F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), (c + F.lit(_MIDDLE)) % 64)))
    sketched = forms.where(n > 1).select("form_hash", n.alias("n"), sketch.alias("sketch"), F.array_distinct(rare).alias("keys"))
    return sketched.select(F.explode("keys").alias("key"), F.struct("form_hash", "n", "sketch").alias("form"))


def _may_be_similar(one: str, two: str, percent: int) -> Column:
    """Whether length and sketch of two forms allow so few edits."""
    most = F.expr(f"{100 - percent} * greatest({one}.n, {two}.n) div 100")
    changed = F.bit_count(F.col(f"{one}.sketch").bitwiseXOR(F.col(f"{two}.sketch")))
    return (F.abs(F.col(f"{one}.n") - F.col(f"{two}.n")) <= most) & (changed <= 2 * most)


def _similar(pairs: DataFrame, forms: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of forms that are similar by the edit distance of their words."""
    pairs = pairs.distinct().checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("form_hash")).distinct()
    texts = forms.join(ends, "form_hash", "left_semi").select("form_hash", _as_letters(F.col("codes")).alias("letters"))
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    most = f"cast({100 - percent} * greatest(length(left), length(right)) div 100 as int)"
    return both.where(F.expr(f"levenshtein(left, right, {most}) >= 0")).select("a", "b").checkpoint()


def _similar_groups(forms: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of all forms that are linked to others by similarity."""
    key = Window.partitionBy("key")
    shared = _rare_neighbours(forms.select("form_hash", "codes"), percent).withColumns({"centre": F.min("form").over(key), "last": F.max("form").over(key)})
    shared = shared.where("centre.form_hash < last.form_hash").drop("last").checkpoint()
    near = shared.where(F.col("form.form_hash") != F.col("centre.form_hash")).where(_may_be_similar("form", "centre", percent))
    links = _similar(near.select(F.col("centre.form_hash").alias("a"), F.col("form.form_hash").alias("b")), forms, percent)

    roots = connected(links)
    placed = shared.join(roots, F.col("form.form_hash") == F.col("node"), "left").select("key", "form", F.coalesce("root", "form.form_hash").alias("root"))
    other = placed.select("key", F.col("form").alias("other"), F.col("root").alias("other_root"))
    apart = placed.join(other, "key").where("root < other_root").where(_may_be_similar("form", "other", percent))
    return connected(links.union(_similar(apart.select(F.col("form.form_hash").alias("a"), F.col("other.form_hash").alias("b")), forms, percent)))


def _as_letters(codes: Column) -> Column:
    """A text with one letter for each word, so that edit distance counts words."""
    letter = lambda c: F.lpad(F.hex(c + F.lit(_MIDDLE + 0x100)), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform(codes, letter), "")), "UTF-16BE")


def sent_to_all(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Marks narrow rows for broadcast if they are few enough; otherwise Spark joins them by shuffle."""
    return F.broadcast(rows) if rows.count() <= most else rows


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The lines to remove: ``doc`` (a struct of id and text hash) and their numbers ``lines`` from 0."""
    percent = round(100 * similarity)
    if percent < 70:
        raise ValueError("lines can be compared at a similarity of 0.7 or more")
    lines = _lines(documents)
    place = F.struct("doc", "line")
    codes = F.transform(words_of(F.col("form")), lambda w: (F.pmod(F.xxhash64(w), F.lit(_CODES)) - _MIDDLE).cast("smallint"))
    forms = (
        lines.select("form_hash", "doc", "line", codes.alias("codes"))
        .groupBy("form_hash")
        .agg(F.min(place).alias("first"), F.first("codes").alias("codes"), F.count("*").alias("n"))
        .checkpoint()
    )
    groups = _similar_groups(forms, percent)
    grouped = forms.join(groups, forms.form_hash == groups.node, "left").withColumn("root", F.coalesce("root", "form_hash"))
    keepers = grouped.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("copies")).where("copies > 1")
    kept = grouped.join(keepers, "root").select("form_hash", "kept").checkpoint()
    return (
        lines.select("form_hash", "doc", "line")
        .join(sent_to_all(kept), "form_hash")
        .where(place != F.col("kept"))
        .groupBy("doc")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents without repeated lines, with all their columns and ``n_lines_removed``.

    Blank lines stay, as do null and empty texts.
    A document whose every line was removed has an empty text. Documents that
    share an id and text are copies of each other in the same place: they keep
    or lose the same lines. ``n_chars``, where present, follows the new text.
    """
    removed = repeated_lines(documents, similarity).select(
        F.col("doc.doc_id").alias("_doc_id"), F.col("doc.text_hash").alias("_text_hash"), F.col("lines").alias("_lines")
    )
    same = documents.doc_id.eqNullSafe(removed._doc_id) & (F.xxhash64(documents.text) == removed._text_hash)
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", i))
    changed = documents.join(removed, same, "left").withColumns(
        {
            "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
            "n_lines_removed": F.coalesce(F.size("_lines"), F.lit(0)),
        }
    )
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed.drop("_doc_id", "_text_hash", "_lines")
