"""Document fingerprints from closed syncmers of words, with DataFrame functions only.

Of every ``WORDS`` words in a row, the run is an anchor if the smallest of its word hashes is that of its first or last word. Whether a run is
chosen depends on its own words alone, so an edit changes only the anchors that it touches. A text's fingerprint
has all its anchors at their word positions, so it grows with the text, and a passage that two texts share shows however long they are.
Of words with more than ``LONGEST_WORD`` characters, as in scripts written without spaces, every character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 4
LONGEST_WORD = 32
RANGE_ROWS = 2_000  # documents that are put in order together
QUANTILES = 100
BROADCAST_ROWS = 1_000_000


def word_hash_array(text: Column) -> Column:
    """A hash of every word, in order; blank and null texts have none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def unit_hash_array(text: Column) -> Column:
    """Like ``word_hash_array``, but with a hash of every character of overlong words."""
    characters = F.flatten(F.transform(F.split(text, r"\s+"), lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))
    overlong = F.transform(F.filter(characters, lambda w: w != ""), lambda w: F.xxhash64(w))
    return F.when(text.rlike(rf"\S{{{LONGEST_WORD + 1}}}"), overlong).otherwise(word_hash_array(text))


def anchors(hashes: Column) -> Column:
    """Per word position, the anchor that begins there or null; a text with words but without such an anchor has one for all its words."""

    def at(first: Column, place: Column) -> Column:
        run = [first, *(F.get(hashes, place + k) for k in range(1, WORDS))]
        return F.when(F.least(run[0], run[-1]) <= F.least(*run[1:-1]), F.when(run[-1].isNotNull(), F.hash(*run)))

    found = F.transform(hashes, at)
    short = F.size(hashes).between(1, 2 * WORDS - 3)  # of WORDS - 1 runs in a row, one is an anchor
    return F.when(short & ~F.exists(found, lambda a: a.isNotNull()), F.array(F.hash(hashes))).otherwise(found)


def written(fingerprint: Column) -> Column:
    """The fingerprint as text: eight hexadecimal digits an anchor, and a dot for every word at which none begins."""
    return F.array_join(F.transform(fingerprint, lambda a: F.lpad(F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "", ".")


def placed_anchors(fingerprint: Column) -> Column:
    """What two texts are compared by: every anchor, and every anchor with the next one and their distance in words.

    The next anchor begins fewer than ``WORDS`` words later.
    """

    def link(anchor: Column, place: Column) -> Column:
        later = [(k, F.get(fingerprint, place + k)) for k in range(1, WORDS)]
        return F.when(anchor.isNotNull(), F.coalesce(*(F.when(a.isNotNull(), F.hash(anchor, a, F.lit(k))) for k, a in later)))

    return F.array_compact(F.concat(fingerprint, F.transform(fingerprint, link)))


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two texts' placed anchors: 1 for equal texts, less if passages are in another order; blank texts are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def add_fingerprints(docs: DataFrame, text_column: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint array of each text in column ``to``."""
    hashed = docs.withColumn("_hashes", unit_hash_array(F.col(text_column)))
    return hashed.withColumn(to, anchors(F.col("_hashes"))).drop("_hashes")


def with_next(rows: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Every row with ``next_<column>`` of the row that follows in descending id order; the first follows the last.

    Rows with equal ids follow one another in the order of ``columns``, null ids come last. Ids are cut into ranges of about RANGE_ROWS
    rows, and the greatest id of each range is also laid at the end of the range above it, so no
    task needs more than one range.
    """
    rows = rows.withColumn("_id", F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))))
    shares = [k / QUANTILES for k in range(QUANTILES + 1)]
    n, bounds = rows.agg(F.count("*"), F.percentile_approx("_id", shares, 10_000)).first()
    if not n:
        return rows.select("*", *(F.col(c).alias(f"next_{c}") for c in columns)).drop("_id")
    lowest = rows.agg(F.min("_id")).first()[0]
    bounds = sorted({lowest, *bounds})
    parts = -(-n // (QUANTILES * RANGE_ROWS))
    edges = F.array(*map(F.lit, bounds))
    place = F.size(F.filter(edges, lambda b: b <= F.col("_id")))
    low, high = F.get(edges, place - 1).cast("double"), F.get(edges, place).cast("double")
    within = F.coalesce(F.floor((F.col("_id").cast("double") - low) / (high - low) * parts), F.lit(0))
    rows = rows.withColumn("_range", place * F.lit(parts) + F.least(within, F.lit(parts - 1)))

    tops = rows.groupBy("_range").agg(F.max("_id").alias("_id"))  # a row per range
    above = F.lead("_range").over(Window.orderBy("_range"))
    first = F.min("_range").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    tops = tops.select("_id", F.coalesce(above, first).alias("_guest_range"))
    if n <= BROADCAST_ROWS * RANGE_ROWS:
        tops = F.broadcast(tops)
    copies = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")), F.struct(F.col("_guest_range").alias("range"), F.lit(True).alias("guest")))
    placed = rows.join(tops, "_id", "left").withColumn("_place", F.explode(F.when(F.col("_guest_range").isNull(), F.slice(copies, 1, 1)).otherwise(copies)))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc("_id"), *columns)
    following = placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.where(~F.col("_place.guest")).drop("_id", "_range", "_guest_range", "_place")


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare.

    The edited text ends with the beginning of the next document (in descending id order) in place of its own second half. Null texts count as
    empty. Columns: the id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    texts = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = with_next(texts, id_column, ["text"])  # fingerprints are made afterwards, since they are as long as the texts
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("half", F.floor(F.col("n_chars") / 2).cast("int"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("half")).cast("int")), F.substring("next_text", F.lit(1), F.col("half")))
    rows = rows.withColumn("edited", edited)
    for text, to in (("text", "own"), ("next_text", "next_own"), ("edited", "changed")):
        rows = add_fingerprints(rows, text, to).withColumn(f"{to}_placed", placed_anchors(F.col(to)))
    return rows.select(
        id_column, "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written(F.col("own")).alias("fingerprint"), written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own_placed"), F.col("changed_placed")).alias("near_edited"), likeness(F.col("own_placed"), F.col("next_own_placed")).alias("near_next"),
    )
