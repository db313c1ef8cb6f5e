"""Removal of repeated lines, equal or one character edit apart, keeping the earliest.

Two lines are within one edit if deleting a character from one or both gives the
same string. So lines emit their deletion variants as hashed keys, equal keys
meet, and the edit distance of what meets is verified.

A line has as many variants as characters, so they are emitted only where a
partner can exist. A single edit leaves the first or the last part of a line
untouched; lines that share neither with another line drop out. For the rest the
line is cut into segments, and only a segment outside which two lines agree gets
deletions. Neither step can lose a pair.

Everything is DataFrame functions. Keys that many lines share are reduced to
their earliest line with partial sums and never paired among themselves, and the rows
of a line that stands almost everywhere are dealt over several tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import cut_lineage
from .rows import busy_keys, join_dealt, put_back, set_apart, with_possible

#: In shorter lines one character often is the difference: "Step 1" and "Step 2", or "De." and "Die.".
EDITED_CHARS = 20
OUTER = " \t\r"


def _bare(line: Column) -> Column:
    """A line without white space around it.

    Trimming goes through all characters of a line, so only lines that need it are trimmed.
    """
    outer = reduce(or_, (line.startswith(c) | line.endswith(c) for c in OUTER))
    return F.when(outer, F.btrim(line, F.lit(OUTER))).otherwise(line)


def _keys(text: Column) -> tuple[Column, Column]:
    """128 bits that stand for a text, as the columns a and b."""
    return F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that is not blank: document, number from 0, and text without white space around it."""
    parts = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("at", "raw"))
    return parts.select("id", "at", _bare(F.col("raw")).alias("line")).where("line != ''")


def _reaches(length: Column) -> Column:
    """Powers of two of which one is at most half as long as a line and as any line one edit away.

    Lines of n and n + 1 characters use the same power unless n + 1 is itself a
    power of two; such lines use the smaller one too.
    """
    reach = F.pow(F.lit(2), F.floor(F.log2(length / 2))).cast("int")
    return F.when(reach * 2 == length, F.array(reach, (reach / 2).cast("int"))).otherwise(F.array(reach))


def _with_reach(lines: DataFrame) -> DataFrame:
    """Add each line's `size` in characters and, a row for each, its reaches."""
    sized = lines.withColumn("size", F.char_length("line"))
    return sized.withColumn("reaches", _reaches(F.col("size"))).withColumn("reach", F.explode("reaches")).drop("reaches")


def _ends(lines: DataFrame) -> DataFrame:
    """Keys `end` of every line's first and last part, with the line's own keys."""
    line, reach = F.col("line"), F.col("reach")
    first = F.xxhash64(F.lit("first"), reach, F.substring(line, F.lit(1), reach))
    last = F.xxhash64(F.lit("last"), reach, F.substring(line, -reach, reach))
    keyed = _with_reach(lines.select("line", *_keys(line))).select("a", "b", F.array(first, last).alias("ends"))
    return keyed.select("a", "b", F.explode("ends").alias("end"))


def _partnered(rows: DataFrame, meeting: str) -> DataFrame:
    """Rows whose `meeting` value also occurs with another line."""
    ends = [F.min("a").alias("_a"), F.max("a").alias("_z"), F.min("b").alias("_b"), F.max("b").alias("_y")]
    shared = rows.groupBy(F.col(meeting).alias("_met")).agg(*ends).where("_a != _z or _b != _y")
    return rows.join(shared, F.col(meeting) == F.col("_met"), "left_semi")


def _segments(lines: DataFrame) -> DataFrame:
    """The segments of lines, each as its text `part` with a key of what is `around` it.

    Every segment also comes with one more character (`longer` is 1), to meet the
    same surroundings in a line that lacks it. Segments grow slower than lines,
    which keeps the work on a very long line in bounds.
    """
    start, width, size, longer = map(F.col, ("start", "width", "size", "longer"))
    wide = F.pow(F.lit(2), F.floor(F.log2(F.greatest("reach", F.lit(1))) * 2 / 3)).cast("int")
    starts = _with_reach(lines).withColumn("width", wide).withColumn("start", F.explode(F.sequence(F.lit(0), size - 1, width)))
    before = F.xxhash64(start, width, F.substring("line", F.lit(1), start)).alias("before")
    cut = starts.select("place", "a", "b", "width", "size", before, F.substring("line", start + 1, size).alias("tail"))
    both = cut.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1))))
    part = F.substring("tail", F.lit(1), width + longer).alias("part")
    around = F.xxhash64("before", F.substring("tail", width + longer + 1, size)).alias("around")
    return both.select("place", "a", "b", part, "longer", around)


def _edited(docs: DataFrame, firsts: DataFrame, id_col: str, text_col: str, edited_chars: int) -> DataFrame:
    """Keys of lines that are one edit away from an earlier line."""
    long_lines = _lines(docs, id_col, text_col).where(F.char_length("line") >= edited_chars)
    ends = cut_lineage(_ends(long_lines).distinct())
    wanted = _partnered(ends, "end").select("a", "b").distinct().join(firsts, ["a", "b"])
    places = cut_lineage(wanted.groupBy(F.col("first.id").alias("id")).agg(F.collect_list("first.at").alias("places")))
    texts = with_possible(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", places).where("possible")
    picked = texts.join(places, "id").select("id", F.explode("places").alias("at"), F.split("text", "\n").alias("raw"))
    found = picked.select(F.struct("id", "at").alias("place"), _bare(F.get("raw", F.col("at"))).alias("line"))
    lines = cut_lineage(found.select("place", "line", *_keys(F.col("line"))))

    close = _partnered(_segments(lines), "around")
    part, size = F.col("part"), F.char_length("part")

    def without(k: Column) -> Column:
        rest = F.concat(F.substring(part, F.lit(1), k - 1), F.substring(part, k + 1, size))
        return F.struct(k.alias("gone"), F.xxhash64("around", rest).alias("variant"))

    deletions = F.when(size > 0, F.transform(F.sequence(F.lit(1), size), without)).otherwise(F.array())
    whole = F.when(F.col("longer") == 0, F.array(F.struct(F.lit(0).alias("gone"), F.xxhash64("around", part).alias("variant"))))
    variants = cut_lineage(close.select("place", F.inline(F.concat(F.coalesce(whole, F.array()), deletions))).distinct())
    # A substitution deletes the same position in both lines; an insertion meets the other line whole.
    earliest = variants.groupBy("variant", "gone").agg(F.min("place").alias("before"))
    same = earliest.select("variant", "gone", "before")
    inserted = earliest.where("gone = 0").select("variant", "before")
    shortened = earliest.where("gone > 0").groupBy("variant").agg(F.min("before").alias("before"))
    met = (
        variants.where("gone > 0").join(same, ["variant", "gone"]).select("place", "before")
        .union(variants.where("gone > 0").join(inserted, "variant").select("place", "before"))
        .union(variants.where("gone = 0").join(shortened, "variant").select("place", "before"))
        .where("before < place")
        .distinct()
    )
    earlier = lines.select(F.col("place").alias("before"), F.col("line").alias("other"))
    verified = met.join(lines, "place").join(earlier, "before").where(F.levenshtein("line", "other", 1) >= 0)
    return verified.select("a", "b").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edited_chars: int = EDITED_CHARS) -> DataFrame:
    """Lines that repeat an earlier one: the document's id and the line's number `at`, from 0.

    Earlier means a smaller id, or a smaller number in the same document. Lines
    are compared without outer white space; blank lines never count. Lines of at
    least `edited_chars` characters (0: all lines) also repeat an earlier such line
    that is one character insertion, deletion or substitution away. Null texts have
    no lines. Ids must be unique.
    """
    lines = _lines(docs, id_col, text_col).select("id", "at", *_keys(F.col("line")))
    firsts = cut_lineage(lines.groupBy("a", "b").agg(F.min(F.struct("id", "at")).alias("first"), F.count(F.lit(1)).alias("n")))
    edited = _edited(docs, firsts.drop("n"), id_col, text_col, edited_chars).withColumn("edited", F.lit(True))
    known = cut_lineage(firsts.join(edited, ["a", "b"], "left").where("n > 1 or edited"))
    busy = busy_keys(firsts, ["a", "b"], "n")
    # Most lines occur once and skip the shuffle.
    asked = with_possible(lines, "a", known).where("possible").drop("possible")
    repeats = join_dealt(asked, known, ["a", "b"], busy, ["id", "at"]).where(F.col("edited") | (F.struct("id", "at") > F.col("first")))
    return repeats.select(F.col("id").alias(id_col), "at")


def without_lines(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take the listed lines out of the documents; adds n_lines and n_removed.

    A text that loses all its lines is empty; a null text stays null and has no lines.
    """
    held = cut_lineage(
        repeats.select(F.col(id_col).alias("id"), "at", F.floor(F.col("at") / 64).cast("int").alias("block"))
        .groupBy("id", "block")
        .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
        .groupBy("id")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("gone"))
    )
    rows = with_possible(set_apart(docs, id=id_col, text=text_col), "id", held).withColumn("parts", F.split("text", "\n"))

    def stays(_: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at("gone", F.floor(at / 64).cast("int")), F.lit(0))
        return F.getbit(bits, at % 64) == 0

    kept = F.when(F.col("gone").isNull(), F.col("parts")).otherwise(F.filter("parts", stays))
    whole = rows.where("not possible").withColumn("gone", F.lit(None).cast(held.schema["gone"].dataType))
    cut = whole.unionByName(rows.where("possible").join(held, "id", "left")).withColumn("kept", kept)
    counted = cut.select(
        "id",
        F.array_join("kept", "\n").alias("text"),
        "rest",
        F.coalesce(F.array_size("parts"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("parts") - F.array_size("kept"), F.lit(0)).alias("n_removed"),
    )
    return put_back(counted, docs, {"n_lines": "n_lines", "n_removed": "n_removed"}, id=id_col, text=text_col)
