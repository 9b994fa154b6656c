"""Scores texts with a probabilistic suffix tree over words.

The root of the tree holds smoothed word frequencies. Deeper nodes are contexts
of one or two preceding words. A node stores the followers seen at least twice,
smoothed by their probability after the shorter context; all other words share
the remaining mass in proportion to it. A context is kept if its followers differ
enough from those of the shorter one.

The log probability of a text is then a sum of one number for each of its words,
word pairs and word triples: what a pair gains as a follower, and what it costs as
a context. These tables grow with the corpus and are joined by shuffle. Only the
most frequent entries, which are limited by their share of all words, go to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import WHITE_SPACE, split_words

SEEN = 2  # how often a follower must occur after its context
FREQUENT = 2e-6  # least share of entries that every task gets: at most 500,000 of each length
DIVERGENCE = 0.02  # least gain in log10 probability per word that a context must bring
WEIGHT = 20.0  # how many observations the shorter context is worth when a follower is smoothed


def _grams(documents: DataFrame, training: Column) -> DataFrame:
    """One row per word, word pair and word triple of each text, with an empty word at its end.

    ``gram`` is a hash of ``context`` (without the last word) and ``shorter`` (without the first).
    """
    words = F.concat(split_words(F.col("text"), WHITE_SPACE), F.array(F.lit("")))
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), training.alias("training"), F.transform(words, lambda w: F.xxhash64(w)).alias("w"))
    rows = rows.select("doc_id", "row", "training", "w", F.explode(F.sequence(F.lit(0), F.size("w") - 1)).alias("at"))
    word = lambda back: F.when(F.col("at") >= back, F.get("w", F.col("at") - back))
    rows = rows.select("doc_id", "row", "training", word(0).alias("word"), word(1).alias("one"), word(2).alias("two"))
    pair = lambda a, b: F.when(F.col(a).isNotNull(), F.xxhash64(a, b))
    rows = rows.withColumns({"last": pair("one", "word"), "before": pair("two", "one")})
    gram = lambda depth, context, shorter: F.struct(F.lit(depth).alias("depth"), F.col(context).alias("context"), F.col(shorter).alias("shorter"))
    first = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("long").alias("context"), F.col("word").alias("shorter"))
    found = rows.select("doc_id", "row", "training", F.explode(F.array(first, gram(1, "one", "word"), gram(2, "before", "last"))).alias("g"))
    found = found.select("doc_id", "row", "training", "g.*").where("depth = 0 or context is not null")
    return found.withColumn("gram", F.when(F.col("depth") == 0, F.col("shorter")).otherwise(F.xxhash64("context", "shorter")))


def _tree(counts: DataFrame, root: Column) -> DataFrame:
    """What each gram adds to the log10 probability of a text: ``base`` by the root (words only) and ``gain`` by contexts."""
    shorter = counts.where("depth = 0").select("gram", "n", root.alias("p"))
    parts = [shorter.select("gram", "n", F.log10("p").alias("base"), F.lit(0.0).alias("gain"))]
    for depth in (1, 2):
        followers = (
            counts.where(F.col("depth") == depth)
            .join(shorter.select(F.col("gram").alias("shorter"), F.col("p").alias("shorter_p")), "shorter")
            .join(shorter.select(F.col("gram").alias("context"), F.col("n").alias("context_n")), "context")
            .withColumn("p", (F.col("n") + WEIGHT * F.col("shorter_p")) / (F.col("context_n") + WEIGHT))
        )
        others = F.log10((1 - F.sum("p")) / (1 - F.sum("shorter_p")))
        contexts = (
            followers.groupBy("context")
            .agg(
                F.first("context_n").alias("context_n"),
                others.alias("others"),
                (F.sum(F.col("p") * F.log10(F.col("p") / F.col("shorter_p"))) + (1 - F.sum("p")) * others).alias("divergence"),
            )
            .where(F.col("divergence") >= DIVERGENCE)
            .checkpoint()
        )
        placed = followers.join(contexts.select("context", "others"), "context", "left")
        placed = placed.withColumn("p", F.when(F.col("others").isNull(), F.col("shorter_p")).otherwise(F.col("p"))).checkpoint()
        none = F.lit(None).cast("double").alias("base")
        gain = F.log10(F.col("p") / F.col("shorter_p")) - F.col("others")
        parts.append(placed.where("others is not null").select("gram", "n", none, gain.alias("gain")))
        parts.append(contexts.select(F.col("context").alias("gram"), F.col("context_n").alias("n"), none, F.col("others").alias("gain")))
        shorter = placed.select("gram", "n", "p")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("gram").agg(F.max("n").alias("n"), F.max("base").alias("base"), F.sum("gain").alias("gain")).checkpoint()


def score(documents: DataFrame, training: Column) -> DataFrame:
    """Learns from the rows where ``training`` holds and scores all of them.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by the root alone)
    and ``score`` (by the tree). Null and empty texts consist of an end. Rows that
    repeat an id and text train once each and are returned once. Without training
    rows all words are unknown and equally likely.
    """
    grams = _grams(documents, training)
    seen = grams.where("training").groupBy("depth", "context", "shorter", "gram").agg(F.count("*").alias("n"))
    counts = seen.where((F.col("depth") == 0) | (F.col("n") >= SEEN)).checkpoint()
    total, kinds = counts.where("depth = 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    chance = lambda n: (n + 0.1) / F.lit(total + 0.1 * (kinds + 1))
    tree = _tree(counts, chance(F.col("n")))

    is_frequent = F.col("n") >= max(SEEN, FREQUENT * total)
    frequent = F.broadcast(tree.where(is_frequent).drop("n"))
    sums = [F.count("base").alias("n_known"), F.sum("base").alias("base"), F.sum("gain").alias("gain")]
    end = (F.col("depth") == 0) & (F.col("gram") == F.xxhash64(F.lit("")))
    by_text = grams.join(frequent, "gram", "left").groupBy("doc_id", "row").agg(
        F.count_if(end).alias("copies"), F.count_if(F.col("depth") == 0).alias("n_tokens"), *sums
    )
    # The others meet their entries in a shuffle and return to their texts as they are.
    rare = grams.select("row", "gram").join(frequent, "gram", "left_anti").join(tree.where(~is_frequent), "gram")
    rare = rare.select("row", "base", "gain").repartition("row").groupBy("row").agg(*sums).toDF("row", "rare_known", "rare_base", "rare_gain")
    both = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"rare_{name.removeprefix('n_')}", F.lit(0))
    base = (both("base") + (F.col("n_tokens") - both("n_known")) * F.log10(chance(F.lit(0)))) / F.col("copies")
    return by_text.join(rare, "row", "left").select(
        "doc_id",
        (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (both("n_known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + both("gain") / F.col("copies")).alias("score"),
    )
