"""Document fingerprints that notice moved text as well as changed text.

Texts are read as pieces of up to eight characters, and ``k`` pieces in a row
form a k-mer. In long runs without white space, as some scripts have, a piece
begins at every character, so that an insertion moves no others. Each k-mer gets its occurrence number in the text, so repeated
passages count as often as they appear. Hashes deal the numbered k-mers into
``slots``; each slot keeps its two smallest, puts them back in text order and
hashes the pair. Two texts agree in a slot only if they share both k-mers in
the same order, which tracks edit distance where plain MinHash sees a set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import let

# The first group is the piece. What follows decides where the next one begins: one character on in a run of 24 or more.
PIECE = r"(?=(\S{1,8}))(?:\S(?=\S{23})|\S{1,8})"

# A numbered k-mer is one long: its hash above, its position in the text in the low bits.
_POSITION_BITS = 30


def _packed(value: Column, position: Column) -> Column:
    """``value`` cut to the free upper bits (never negative) with the position below."""
    return F.shiftleft(F.shiftrightunsigned(value, _POSITION_BITS + 1), _POSITION_BITS).bitwiseOR(position.cast("long"))


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _kmers(text: Column, k: int) -> Column:
    """All k-mers of a text as packed hash and position; a text of fewer pieces is one k-mer."""

    def build(pieces: Column) -> Column:
        last = F.greatest(F.size(pieces) - k, F.lit(0))
        kmer = lambda i: _packed(F.xxhash64(*[F.get(pieces, i + j) for j in range(k)]), i)
        return F.when(F.size(pieces) > 0, F.transform(F.sequence(F.lit(0), last), kmer)).otherwise(F.array().cast("array<long>"))

    return let(F.regexp_extract_all(text, F.lit(PIECE), F.lit(1)), build)


def _numbered(kmers: Column) -> Column:
    """Rehashes every k-mer with its occurrence number; equal ones lie side by side after sorting."""

    def build(ordered: Column) -> Column:
        new = lambda i: (i == 0) | (_hash_part(F.get(ordered, i)) != _hash_part(F.get(ordered, i - 1)))
        starts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), new)

        def number(firsts: Column) -> Column:
            def run(first: Column, nth: Column) -> Column:
                end = F.coalesce(F.get(firsts, nth + 1), F.size(ordered))
                return F.transform(
                    F.slice(ordered, first + 1, end - first),
                    lambda x, seen: _packed(F.xxhash64(_hash_part(x), seen), x.bitwiseAND((1 << _POSITION_BITS) - 1)),
                )

            return F.flatten(F.transform(firsts, run))

        return F.when(F.size(ordered) > 0, let(starts, number)).otherwise(ordered)

    return let(F.sort_array(kmers), build)


def fingerprint(text: Column, slots: int = 32, k: int = 2) -> Column:
    """An array of ``slots`` signatures; a slot that no k-mer fell into is null.

    ``slots`` is a power of two. Null, empty and blank texts have only null slots.
    Equal texts have equal fingerprints.
    """
    width = (1 << (63 - _POSITION_BITS)) // slots  # hash values of one slot

    def sign(ordered: Column) -> Column:
        slot = lambda i: F.floor(_hash_part(F.get(ordered, i)) / width)
        opens = lambda i: (i == 0) | (slot(i) != slot(i - 1))
        firsts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), opens)
        position = lambda x: x.bitwiseAND((1 << _POSITION_BITS) - 1)

        def pair(first: Column) -> Column:
            one, two = F.get(ordered, first), F.get(ordered, first + 1)
            alone = two.isNull() | (slot(first) != slot(first + 1))
            forward = F.xxhash64(_hash_part(one), _hash_part(two))
            backward = F.xxhash64(_hash_part(two), _hash_part(one))
            signature = F.when(alone, F.xxhash64(_hash_part(one))).when(position(one) < position(two), forward).otherwise(backward)
            return F.struct(slot(first).cast("int").alias("slot"), signature.alias("signature"))

        by_slot = F.map_from_entries(F.transform(firsts, pair))
        whole = let(by_slot, lambda found: F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda s: F.try_element_at(found, s)))
        return F.when(F.size(ordered) > 0, whole).otherwise(F.array_repeat(F.lit(None).cast("long"), slots))

    return let(F.sort_array(_numbered(_kmers(F.coalesce(text, F.lit("")), k))), sign)


def likeness(left: Column, right: Column) -> Column:
    """Estimated similarity of two texts from their fingerprints, 0 to 1.

    Pairs of k-mers agree about as often as the square of the share of k-mers
    that the texts have in common, so the root of the agreeing share is returned.
    Two texts without k-mers are alike; a text without is unlike any other.
    """
    both = F.zip_with(left, right, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b).cast("int")))
    used = F.filter(both, lambda x: x.isNotNull())
    share = let(used, lambda u: F.size(F.filter(u, lambda x: x == 1)) / F.nullif(F.size(u), F.lit(0)))
    return F.coalesce(F.sqrt(share), F.lit(1.0))


def to_text(signatures: Column) -> Column:
    """A fingerprint as hexadecimal signatures joined by dots, with nothing for an empty slot."""
    return F.array_join(F.transform(signatures, lambda s: F.coalesce(F.lower(F.hex(s)), F.lit(""))), ".")


def _with_follower(rows: DataFrame) -> DataFrame:
    """Adds ``follower``: key and length of the row whose key comes next; after the last comes the first.

    Keys are cut into ranges that are ordered side by side; only the first row
    of each range is compared across ranges.
    """
    row = F.struct("key", "n_chars")
    ranges = rows.distinct().repartitionByRange("key").withColumn("range", F.spark_partition_id()).checkpoint()
    firsts = ranges.groupBy("range").agg(F.min(row).alias("first"))
    across = F.coalesce(F.lead("first").over(Window.orderBy("range")), F.min("first").over(Window.partitionBy()))
    inside = F.lead(row).over(Window.partitionBy("range").orderBy("key"))
    return ranges.join(F.broadcast(firsts.select("range", across.alias("after"))), "range").select(
        "key", F.coalesce(inside, "after").alias("follower")
    )


def edit_sensitivity(documents: DataFrame, slots: int = 32, k: int = 2) -> DataFrame:
    """Fingerprints every document before and after an edit, and compares them.

    The edit replaces the last third of a text by the start of the next document's
    text, in descending order of ``doc_id``; after the last document comes the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256`` (a digest of the edited text), ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the first fingerprint to the second
    (``near_edited``) and to the next document's (``near_next``).

    Null texts are read as empty. Rows that share an id are ordered by a hash of
    their text, and rows that repeat both count as one neighbour. A null id comes last.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("key"), text.alias("text"))
    order = _with_follower(texts.select("key", F.length("text").alias("n_chars")))
    # Each text goes to the document it comes after, cut to the length needed there.
    sent = (
        texts.join(order, "key")
        .groupBy(F.col("follower.key").alias("key"))
        .agg(F.first(F.expr("left(text, cast(follower.n_chars div 3 as int))")).alias("start"), F.first("key").alias("next_key"))
    )
    kept = F.expr("left(text, cast(length(text) - length(text) div 3 as int))")
    edited = texts.join(sent, "key").withColumn("edited", F.concat(kept, "start"))
    signed = edited.select(
        "key",
        "next_key",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text"), slots, k).alias("fingerprint"),
        fingerprint(F.col("edited"), slots, k).alias("edited_fingerprint"),
    ).checkpoint()
    others = signed.select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_fingerprint")).dropDuplicates(["next_key"])
    both = signed.join(others, "next_key")
    return both.select(
        "key.doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
