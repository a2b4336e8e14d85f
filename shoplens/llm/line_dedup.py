"""Removing lines that repeat an earlier line of the corpus, up to one edit.

Two lines are copies if they are equal or if one character inserted, deleted or
replaced makes them equal. Then both yield the same string once the right
character is left out, so every line emits the hashes of all strings that lack
one of its characters, and equal hashes meet in a join. All steps are built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import columns_of, free_name, stored
from shoplens.sources.tables import read_table

# For texts that go on to training: shorter lines, such as headings and list marks, are copies only of
# equal lines, since one edit can make another word of them.
MIN_LINE_CHARS = 20


def _place(doc_id: Column, line: Column) -> Column:
    """One number that orders lines by document and position; documents without id come first."""
    document = F.coalesce(doc_id.cast("decimal(20,0)"), F.lit("-9999999999999999999").cast("decimal(20,0)"))
    return (document * F.lit(10 ** 10).cast("decimal(11,0)") + line).cast("decimal(38,0)")


def _half_keys(line: Column) -> list[Column]:
    """Hashes of which two lines one edit apart share at least one.

    The edit lies in the first or in the second half of the shorter line, so
    the other half is the same in both. A line can be the shorter of a pair or
    exceed the shorter one by a character.
    """
    keys = []
    for longer_by in (0, 1):
        size = F.length(line) - longer_by
        half = F.floor(size / 2).cast("int")
        keys.append(F.xxhash64(F.lit("start"), size, F.left(line, half)))
        keys.append(F.xxhash64(F.lit("end"), size, F.right(line, half)))
    return keys


def _with_near_key(lines: DataFrame) -> DataFrame:
    """Of distinct lines with keys, those that share half of their text with a line of about equal length."""
    keys = lines.where("key_0 is not null").select(
        "hash", F.explode(F.array("key_0", "key_1", "key_2", "key_3")).alias("key"))
    shared = keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where(
        "low != high").select("key")
    return keys.join(shared, "key").select("hash").distinct()


def _text_hash(line: Column, shift: int) -> Column:
    """Exclusive or over the hashes of a line's characters with their positions."""
    hashes = F.transform(F.split(line, ""), lambda character, at: F.xxhash64(character, at - shift))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))


def _deletions(lines: DataFrame) -> DataFrame:
    """For each line the hash of its whole text (at -1) and of its text without character ``at``.

    A text's hash is the exclusive or over hashes of (character, position). The
    hash without one character then follows from a running sum over the line,
    so a line costs no more than its length. ``whole`` and ``shifted`` are the
    line's own hashes, by position and by position less one; they come stored,
    since Spark would otherwise work them out again for each character.
    """
    # Lines are dealt out by hash before they are cut, so that characters don't move.
    characters = lines.repartition("hash").select("hash", "first", "shifted",
                              F.posexplode(F.split("line", "")).alias("at", "character")).select(
        "hash", "first", "shifted", "at", F.xxhash64("character", "at").alias("here"),
        F.xxhash64("character", F.col("at") - 1).alias("before"))
    so_far = Window.partitionBy("hash").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = characters.withColumn(
        "both", F.bit_xor(F.col("here").bitwiseXOR(F.col("before"))).over(so_far))
    lacking = running.select(
        "hash", "first", "at",
        F.col("both").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("shifted")).alias("variant"))
    return lacking.union(lines.select("hash", "first", F.lit(-1).alias("at"), "whole"))


def _near_copies(lines: DataFrame) -> DataFrame:
    """Hashes of distinct lines that are one edit away from an earlier one."""
    mine = F.struct("first", "hash")
    same_place = Window.partitionBy("variant", "at")
    same_variant = Window.partitionBy("variant")
    # The wider window comes first, so that both need one shuffle.
    met = _deletions(lines).select(
        "hash", "first", "variant", "at",
        # One character more or less: the whole of one line equals the other without it.
        F.min(F.when(F.col("at") < 0, mine)).over(same_variant).alias("whole"),
        F.min(F.when(F.col("at") >= 0, mine)).over(same_variant).alias("lacking")).select(
        "hash", "first", "at", "whole", "lacking",
        # One character replaced: both lack the character at the same position.
        F.min(mine).over(same_place).alias("replaced"))
    earlier = F.explode(F.array("replaced", F.when(F.col("at") < 0, F.col("lacking"))
                                .otherwise(F.col("whole"))))
    pairs = (met.select("hash", "first", earlier.alias("earlier"))
             .where("earlier.first < first")
             .select("hash", F.col("earlier.hash").alias("earlier")).distinct())
    texts = lines.select("hash", "line")
    return (pairs.join(texts, "hash")
            .join(texts.select(F.col("hash").alias("earlier"), F.col("line").alias("other")), "earlier")
            .where(F.levenshtein("line", "other", 1) >= 0).select("hash").distinct())


def without_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           min_chars: int = 1) -> DataFrame:
    """Documents with repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed``.

    A line goes if an equal line, or one at most one edit away, stands earlier
    in the corpus, in order of document id and position. Lines of fewer than
    ``min_chars`` characters go only if an equal one stands earlier. Blank lines
    part paragraphs: they are never compared, and stay. NULL texts stay NULL and
    have no lines; an empty text has one. Documents with equal ids are versions
    of one document: a line at the same position in two of them is no copy.
    Documents without id count as the earliest, and as versions of each other.
    Other columns pass through, except for existing ones named like the two new
    ones.
    """
    named = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    lines = named.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    is_long = F.length("line") >= min_chars
    compared = lines.where(F.col("line").rlike(r"(?U)\S")).select(
        "id", "at", F.xxhash64("line").alias("hash"), _place(F.col("id"), F.col("at")).alias("place"),
        *(F.when(is_long, key).alias(f"key_{k}") for k, key in enumerate(_half_keys(F.col("line")))))
    places = stored(compared, "line-places")
    distinct = stored(places.groupBy("hash").agg(
        F.min("place").alias("first"), *(F.min(f"key_{k}").alias(f"key_{k}") for k in range(4))),
        "distinct-lines")

    suspects = _with_near_key(distinct).join(distinct.select("hash", "first"), "hash")
    origins = suspects.join(places.select("hash", F.col("place").alias("first"), "id", "at"),
                            ["hash", "first"]).select("hash", "first", F.col("id").alias("origin"), "at")
    suspect_lines = stored(
        named.join(origins, F.col("id").eqNullSafe(F.col("origin")))
        .select("hash", "first", F.get(F.split("text", "\n"), F.col("at")).alias("line"))
        .where(F.xxhash64("line") == F.col("hash")).dropDuplicates(["hash"])
        .withColumns({"whole": _text_hash(F.col("line"), 0), "shifted": _text_hash(F.col("line"), 1)}),
        "suspect-lines")
    near = stored(_near_copies(suspect_lines), "near-lines").withColumn("near", F.lit(True))

    decided = distinct.select("hash", "first").join(near, "hash", "left")
    removed = places.join(decided, "hash").where("near or place != first").select("id", "at").distinct()
    change = free_name(documents, "change")
    changes = removed.groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("gone")).select(
        F.struct("id", F.size("gone").alias("removed"), _marks("gone").alias("marks")).alias(change))
    of_change = lambda field: F.col(change)[field]
    kept = F.array_join(F.zip_with(F.split(text, "\n"), F.split(of_change("marks"), ""),
                                   lambda line, mark: F.when(mark == "0", None).otherwise(line)), "\n")
    names = [name for name in documents.columns if name.lower() not in ("n_lines", "n_removed")]
    return documents.join(changes, F.col(doc_id).eqNullSafe(of_change("id")), "left").select(
        *(F.when(of_change("marks").isNull(), column).otherwise(kept).alias(name) if name == text else column
          for name, column in zip(names, columns_of(documents, ["n_lines", "n_removed"]))),
        F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col(text).isNull(), 0).otherwise(F.coalesce(of_change("removed"), F.lit(0))).cast("long")
        .alias("n_removed"))


def _marks(gone: str) -> Column:
    """A string with a 0 at the given sorted positions and a 1 at those before and between."""
    return F.array_join(F.zip_with(gone, F.concat(F.array(F.lit(-1)), gone), lambda at, last: F.concat(
        F.repeat(F.lit("1"), at - last - 1), F.lit("0"))), "")


def deduplicated_documents(documents: DataFrame) -> DataFrame:
    """Documents without repeated lines, with the columns they had.

    A document of which every line went is gone as well. ``n_chars`` follows
    the text where it exists.
    """
    left = without_repeated_lines(documents, min_chars=MIN_LINE_CHARS).where("n_removed = 0 or n_removed < n_lines")
    if "n_chars" in documents.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text"))
                               .otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType))
    return left.select(columns_of(documents))


def run_remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its remaining text and how many of its lines repeated earlier ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(documents)
