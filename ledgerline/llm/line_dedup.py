"""Removing repeated lines, exact or one character apart, across all documents.

Two lines match if one insertion, deletion or replacement of a character turns one into the other (after trimming,
lower case). A line goes if an earlier line, by document and position, matches it; so the earliest stays.

Matching lines are found by a deletion neighbourhood: every line emits the hashes of all its variants with one
stretch deleted, and lines with an equal variant are joined. Stretches are single characters in lines of up to
``VARIANTS`` characters and 1/``VARIANTS`` of the line in longer ones, so the number of variants is bounded. Lines that
share a longer stretch's variant then emit that stretch's own variants with one character deleted. Lines equal but for one
character at the same place are all one edit apart, so each variant only has to tell its lines which of them is the
earliest: the work grows with the lines, never with pairs of them.

Variants are many, so only lines that can have a partner emit them. One edit leaves the first or the second half
of a line as it was, so matching lines share the hash of a half, cut alike; lines that share no half with a different
line are passed over. Equal lines are counted as one first, so a line that fills a third of all rows is one row
in every join of texts.

Rows: NULL texts have no lines and stay NULL. Lines shorter than ``SHORTEST`` characters always stay (blank lines,
brackets, list marks). Rows with the same key count as one document. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

SHORTEST = 10
VARIANTS = 128


def plain(line: Column) -> Column:
    return F.lower(F.trim(line))


def half_hashes(line: Column) -> Column:
    """Hashes of both halves, cut for the line's own length and for one more (the length of a longer partner)."""
    length = F.char_length(line)

    def halves(total: Column) -> list[Column]:
        middle = F.floor(total / 2).cast("int")
        rest = total - middle
        return [F.xxhash64(total, F.lit("first"), F.substring(line, F.lit(1), middle)),
                F.xxhash64(total, F.lit("second"), F.substring(line, F.greatest(length - rest + 1, F.lit(1)), rest))]

    return F.array(*halves(length), *halves(length + 1))


def variants(line: Column) -> Column:
    """The line's variants with one stretch deleted: ``variant``, a hash, and the ``stretch`` with its full ``size``.

    The lines of a pair may differ in length by one, so each line is cut as if it had its own length and as if it had
    one more: both lines are then cut alike for the longer one's length.
    """
    length = F.char_length(line)

    def cut(total: Column) -> Column:
        step = F.ceil(total / VARIANTS).cast("int")

        def one(i: Column) -> Column:
            start, rest = i * step, F.greatest(total - (i + 1) * step, F.lit(0))
            after = F.greatest(length - rest, F.lit(0))
            return F.struct(
                F.xxhash64(total, i, F.substring(line, F.lit(1), start), F.substring(line, after + 1, rest)).alias("variant"),
                F.when(step > 1, F.substring(line, start + 1, after - start)).alias("stretch"),
                F.least(step, total - start).alias("size"))

        return F.transform(F.sequence(F.lit(0), F.floor((total - 1) / step).cast("int")), one)

    return F.concat(cut(length), cut(length + 1))


def finer_variants(variant: Column, stretch: Column, size: Column) -> Column:
    """Hashes of a deleted stretch without its first, second, ... character; one that is a character short stays whole."""
    short = F.char_length(stretch) < size
    each = F.transform(F.sequence(F.lit(0), size - 1), lambda j: F.xxhash64(variant, j, F.when(short, stretch).otherwise(
        F.concat(F.substring(stretch, F.lit(1), j), F.substring(stretch, j + 2, size)))))
    return F.when(stretch.isNull(), F.array(variant)).otherwise(each)


def of_several_lines(keys: DataFrame, name: str) -> DataFrame:
    """The rows whose key different lines share, with the place of the earliest of these lines as ``earliest``."""
    shared = keys.groupBy(name).agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.min("first").alias("earliest"))
    return keys.join(shared.where("low <> high").select(name, "earliest"), name)


def near_lines(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """For each line (``hash``) one edit apart from an earlier one: the earliest such line's place, ``near``."""
    halves = marks.select("hash", F.explode("halves").alias("half"))
    shared = (halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
              .where("low <> high").select("half"))
    able = written(halves.join(shared, "half", "left_semi").select("hash").distinct(), "partnered-lines")
    texts = lines.join(able, "hash", "left_semi").groupBy("hash").agg(
        F.first("text").alias("text"), F.min(F.struct("key", "line")).alias("first"))
    keys = written(texts.repartition("hash").select("hash", "first", F.explode(variants(F.col("text"))).alias("cut"))
                   .select("hash", "first", "cut.*"), "line-variants")
    finer = written(of_several_lines(keys, "variant").drop("earliest").select(
        "hash", "first", F.explode(finer_variants(F.col("variant"), F.col("stretch"), F.col("size"))).alias("finer")),
        "shared-variants")
    return (of_several_lines(finer, "finer").where(F.col("earliest") < F.col("first"))
            .groupBy("hash").agg(F.min("earliest").alias("near")))


def repeated_lines(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The lines that go, one row each.

    ``key`` and ``line`` (position from 0) say which line, ``kept_key`` and ``kept_line`` the earliest one that
    matches it, and ``distance`` how many edits apart they are (0 or 1).
    """
    lines = (docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("line", "text"))
             .withColumn("text", plain(F.col("text"))).where(F.char_length("text") >= SHORTEST)
             .withColumn("hash", F.xxhash64("text")))
    marks = written(lines.select("key", "line", "hash", half_hashes(F.col("text")).alias("halves")), "lines")
    place = F.struct("key", "line")
    firsts = marks.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    kept = (firsts.join(near_lines(lines, marks), "hash", "left").where("copies > 1 or near < first")
            .select("hash", "first", F.least("first", "near").alias("kept")))
    return (marks.select("hash", "key", "line").join(kept, "hash").where(F.col("kept") < place)
            .select(F.col("key").alias(key), "line", F.col("kept.key").alias("kept_key"),
                    F.col("kept.line").alias("kept_line"), (F.col("kept") != F.col("first")).cast("int").alias("distance")))


def without_repeated_lines(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents without the lines that go; a document of which no line is left goes as well."""
    gone = repeated_lines(docs, key, text).groupBy(F.col(key).alias("_key")).agg(F.collect_set("line").alias("_gone"))
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    rest = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return (docs.join(gone, F.col(key) == F.col("_key"), "left")
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(rest))
            .where(F.col("_gone").isNull() | (F.trim(text) != "")).drop("_key", "_gone"))
