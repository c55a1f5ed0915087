"""Order-independent document fingerprints: a multiset hash that adds up.

Every passage of a text (a line or a sentence) is hashed to a wide vector of bits, and the fingerprint is the sum of
these vectors, lane by lane, modulo 2**20. So it does not depend on the passages' order, and passages are added or
removed by adding or subtracting their vectors. Equal multisets of passages have equal fingerprints; different ones
differ unless all lanes agree by chance (one in 2**126 for a single changed passage).

As every lane holds random bits, the squared distance of two fingerprints estimates how many passages two texts
do not share, and ``likeness`` turns that into a share of common passages between 0 and 1.

Everything is a column expression of built-in functions. Rows: NULL is taken as the empty text, which has no passages
and the zero fingerprint; white space around passages and empty passages do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A passage ends with its line, its sentence or its table cell.
PASSAGE_END = r"[.!?;|\n]+"

# One long holds three lanes of 20 bits, each with a spare bit above it that catches the carry of an addition.
LANE_BITS = 20
STEP = LANE_BITS + 1
ONE_EACH = sum(1 << (STEP * i) for i in range(3))
LANES_MASK = ((1 << LANE_BITS) - 1) * ONE_EACH
SEEDS = (0, 1)
WORDS = len(SEEDS) * STEP
LANES = WORDS * 3


def add(left: Column, right: Column) -> Column:
    """Fingerprint of two texts' passages together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(LANES_MASK)))


def remove(whole: Column, part: Column) -> Column:
    """Fingerprint without the passages of ``part``, which must be in it."""
    carry = F.lit(ONE_EACH << LANE_BITS)
    return F.zip_with(whole, part, lambda a, b: (a.bitwiseOR(carry) - b).bitwiseAND(F.lit(LANES_MASK)))


def fingerprint(text: Column, passage_end: str = PASSAGE_END) -> Column:
    """The fingerprint as ``array<long>``: ``WORDS`` packed lane sums, then the number of passages."""
    passages = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), passage_end), lambda p: F.trim(p)),
                        lambda p: p != "")
    hashes = F.transform(passages, lambda p: F.array(*[F.xxhash64(F.lit(seed), p) for seed in SEEDS]))
    one = F.lit(ONE_EACH)

    def lane_sum(hashes: Column, seed: int, shift: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
            total + F.shiftright(h[seed], shift).bitwiseAND(one)).bitwiseAND(F.lit(LANES_MASK)))

    sums = F.transform(F.array(hashes), lambda all_hashes: F.array(
        *[lane_sum(all_hashes, seed, shift) for seed in range(len(SEEDS)) for shift in range(STEP)],
        F.size(all_hashes).cast("long").bitwiseAND(F.lit((1 << LANE_BITS) - 1))))
    return sums[0]


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal text of fixed length."""
    return F.concat_ws("", F.transform(prints, lambda word: F.lpad(F.lower(F.hex(word)), 16, "0")))


def length(prints: Column, other: Column) -> Column:
    """Estimated number of passages (squared, for repeated ones) that ``prints`` has beyond ``other``."""
    size, span = WORDS, 1 << (LANE_BITS + 1)
    surplus = F.element_at(prints, size + 1) - F.element_at(other, size + 1)

    def squares(a: Column, b: Column) -> Column:
        total = F.lit(0.0)
        for lane in range(3):
            bits = F.lit((1 << LANE_BITS) - 1)
            lanes = [F.shiftright(x, STEP * lane).bitwiseAND(bits) for x in (a, b)]
            # Twice the difference less the surplus of passages has mean 0; half a span brings it round the zero.
            centred = F.pmod((lanes[0] - lanes[1]) * 2 - surplus + span // 2, F.lit(span)) - span // 2
            total = total + centred * centred
        return total

    each = F.zip_with(F.slice(prints, 1, size), F.slice(other, 1, size), squares)
    return F.aggregate(each, F.lit(0.0), lambda total, x: total + x) / LANES


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common passages among all passages of two texts; 1 for equal fingerprints."""
    nothing = F.array_repeat(F.lit(0).cast("long"), WORDS + 1)
    apart = length(left, right)
    union = (length(left, nothing) + length(right, nothing) + apart) / 2
    share = F.lit(1.0) - apart / F.greatest(union, F.lit(1e-9))
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(share, F.lit(1.0))))


def with_next(docs: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row with the next smaller ``key``; after the smallest, of the largest.

    Rows are cut into ranges of the key, so that no task sorts the whole table. The first row of each range is also
    lent to the range above it, where it follows the last row. The large column is shuffled once.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx(key, steps, 100 * ranges)).first()[0] if steps else []
    cuts = sorted(set(cuts or []))
    rank = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c < F.col(key))) if cuts \
        else F.lit(0)
    keys = docs.groupBy(rank.alias("_range")).agg(F.max(key).alias("_first")).where("_first is not null")
    firsts = sorted(keys.collect(), key=lambda r: r["_range"])
    # The range above borrows; the lowest range borrows from the highest.
    lent = [(r["_first"], firsts[(i + 1) % len(firsts)]["_range"]) for i, r in enumerate(firsts)]
    loans = spark.createDataFrame(lent, "_first long, _to int")
    own = F.struct(rank.cast("int").alias("range"), F.lit(False).alias("lent"))
    places = F.when(F.col("_to").isNull(), F.array(own)).otherwise(
        F.array(own, F.struct(F.col("_to").alias("range"), F.lit(True).alias("lent"))))
    following = Window.partitionBy("_place.range").orderBy("_place.lent", F.col(key).desc())
    return (docs.join(F.broadcast(loans), F.col(key) == F.col("_first"), "left")
            .withColumn("_place", F.explode(places))
            .withColumn(name, F.lead(value).over(following))
            .where(~F.col("_place.lent")).drop("_place", "_first", "_to"))


def replace_tail(text: Column, other: Column) -> Column:
    """``text`` with its last half (rounded down) replaced by as many characters of ``other``'s start."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(other, F.lit(1), half))
