"""Dropping boilerplate lines by a log-template tree.

Lines are filed in a tree of fixed depth: first by their number of tokens, then
by their leading tokens, where tokens with digits count as one variable field.
Lines of a leaf are grouped by those of their further words that are most frequent at
their places. A group shares a template, and its other words are variable fields. A
template found in many documents is boilerplate, such as a licence or navigation
line, and its lines are dropped.

Common turns of phrase also bring lines of a leaf together, the more the larger the
corpus. In a template, though, some words hardly occur without each other, while
words of ordinary sentences also occur in many other lines of the leaf.

Everything runs as DataFrame expressions. Lines are filed by short keys first, and
only those in leaves of many documents are taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.tables import stored

_FIELD = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*"  # a whole token with a digit
_LETTER = r"\p{L}"
_TOGETHER = 0.75  # share of a word's lines that a template has, if the word belongs to it


def _masked(line: Column) -> Column:
    """The line with each token that has a digit as a variable field."""
    return F.regexp_replace(line, _FIELD, "<*>")


def _pattern(line: Column) -> Column:
    """The masked line; without a word outside the fields, as in rows of numbers, the line itself."""
    return F.when(_masked(line).rlike(_LETTER), _masked(line)).otherwise(line)


def _flags(lines: DataFrame, flag: Column) -> DataFrame:
    """``flags`` of all lines of a text in order, for texts where any is set."""
    in_order = F.array_sort(F.collect_set(F.struct("at", F.coalesce(flag, F.lit(False)).alias("flag"))))
    marked = lines.groupBy("row_key").agg(in_order.alias("lines"), F.bool_or(flag).alias("some"))
    return marked.where("some").select("row_key", F.col("lines.flag").alias("flags"))


def _templates(lines: DataFrame, depth: int, agreement: float) -> DataFrame:
    """The ``template`` of each ``line_key`` that shares one with other lines of its ``leaf``.

    All counts are of different lines, so a line found everywhere weighs no more than others.
    """
    # The leaf itself is the first word of its lines.
    tokens = F.transform(F.split("line", " "), lambda token, place: F.struct(place.alias("place"), F.when(place >= depth, token).alias("token")))
    words = F.filter(tokens, lambda word: (word.place == 0) | word.token.rlike(_LETTER))
    slots = F.transform(words, lambda word: F.xxhash64("leaf", word.place, word.token))
    placed = stored(lines.select("line_key", F.explode(slots).alias("slot")), "line-words")
    counted = placed.join(placed.groupBy("slot").agg(F.count("*").alias("lines")), "slot")
    by_count = F.sort_array(F.collect_list(F.struct("lines", "slot")), asc=False).alias("words")
    ranked = counted.groupBy("line_key").agg(by_count).where(F.size("words") > 1)
    shared = F.ceil((F.size("words") - 1) * F.lit(agreement)).cast("int")
    first = F.slice("words", 1, F.greatest(shared, F.lit(1)) + 1)
    grouped = stored(ranked.select("line_key", F.col("words.lines").alias("counts"), F.xxhash64(F.array_sort(first.slot)).alias("template")), "line-groups")
    sizes = grouped.groupBy("template").agg(F.count("*").alias("size")).where("size > 1")
    own = F.filter("counts", lambda lines: (lines >= F.col("size")) & (lines * _TOGETHER <= F.col("size")))
    return grouped.join(sizes, "template").where(F.size(own) > 1).select("line_key", "template")


def drop_recurring_lines(docs: DataFrame, min_documents: int = 10, depth: int = 3, agreement: float = 0.5) -> DataFrame:
    """Drop lines whose template occurs in ``min_documents`` different texts or more.

    Tokens lie between single spaces. Lines of a leaf share a template if they agree
    in at least ``agreement`` of their words after the ``depth`` leading tokens, at
    least one, and if two of their words, or one and the leading tokens, are hardly
    found apart in the leaf. Any other line is a template of its own, but for its
    fields with digits; without words it recurs only as it stands. Returns ``doc_id``,
    ``n_lines``, ``n_dropped`` and ``text``, the lines left in their order. Blank lines
    are never dropped. Copies of one text count once, so copying a document does not
    make its lines boilerplate. A null text has no lines and stays null. Repeated rows
    and null ids are treated like any other.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    split = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("print"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    tokens = F.length("line") - F.length(F.translate("line", " ", ""))
    leaf = F.when(F.col("line").rlike(r"\S"), F.xxhash64(tokens, _masked(F.substring_index("line", " ", depth)))).alias("leaf")
    lines = stored(split.select("row_key", "print", "at", leaf), "lines")

    def in_many(lines: DataFrame, key: str) -> DataFrame:
        return lines.select(key, "print").distinct().groupBy(key).agg(F.count("print").alias("texts")).where(F.col("texts") >= min_documents).select(key, F.lit(True).alias("common"))

    # Take the lines of common leaves apart.
    leaves = in_many(lines.where("leaf is not null"), "leaf").withColumnRenamed("leaf", "place")
    placed = lines.withColumn("place", F.coalesce("leaf", F.xxhash64("row_key", "at")))  # blank lines meet nothing, each in its own place
    opened = texts.join(_flags(placed.join(leaves, "place", "left"), F.col("common")), "row_key")
    chosen = F.zip_with(F.split("text", "\n"), "flags", lambda line, flag: F.when(flag, line))
    common = opened.select("row_key", F.xxhash64("text").alias("print"), F.posexplode(chosen).alias("at", "line")).where("line is not null")
    common = common.select("row_key", "print", "at", leaf, _pattern(F.col("line")).alias("line"))
    filed = stored(common.withColumn("line_key", F.xxhash64("leaf", "line")), "common-lines")
    templates = _templates(filed.select("leaf", "line", "line_key").dropDuplicates(["line_key"]), depth, agreement)
    template = F.coalesce("template", "line_key").alias("template")
    named = filed.join(templates, "line_key", "left").select("row_key", "at", "print", template)
    dropped = named.join(in_many(named, "template"), "template").select("row_key", "at", "common").distinct()

    found = texts.join(_flags(lines.select("row_key", "at").join(dropped, ["row_key", "at"], "left"), F.col("common")), "row_key", "left")
    left = F.zip_with(F.split("text", "\n"), "flags", lambda line, flag: F.when(~flag, line))
    return found.select(
        "doc_id",
        F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")) + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("flags", lambda flag: flag)), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
    )
