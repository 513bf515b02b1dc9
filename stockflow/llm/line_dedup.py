"""Remove passages of lines that stand earlier in the collection.

Every three consecutive lines form a window.  A window that occurs more than
once keeps its first occurrence; the lines that later occurrences cover are
merged into ranges and cut out.  A text of fewer lines is one window with marks
behind its end, so it only equals another whole text.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import fresh

WINDOW = 3


def line_windows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, line, a, b): the text (its id and hash), position and 128-bit hash of each window that isn't all blank."""
    # No line holds a line break, so none has the hash of the end mark.
    blank, end = F.xxhash64(F.lit("")), F.xxhash64(F.lit("\n"))
    lines = F.transform(F.split(text, "\n"), lambda x: F.xxhash64(F.trim(x)))
    known = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull())
    hashed = known.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("doc"), lines.alias("h"))
    hashed = hashed.select("doc", F.concat("h", F.array_repeat(end, WINDOW - F.size("h"))).alias("h"))
    places = F.sequence(F.lit(0), F.size("h") - WINDOW)

    def window(i: Column) -> Column:
        x, y, z = (F.get("h", i + k) for k in range(WINDOW))
        return F.struct(
            i.alias("line"),
            F.xxhash64(x, y, z).alias("a"),
            F.xxhash64(z, y, x).alias("b"),
            ((x == blank) & y.isin(blank, end) & z.isin(blank, end)).alias("blank"),
        )

    return hashed.select("doc", F.inline(F.transform(places, window))).where("not blank").drop("blank")


def repeated_ranges(windows: DataFrame) -> DataFrame:
    """(doc, ranges): merged line ranges, end excluded, that later occurrences of a window cover."""
    place = F.struct("doc", "line")
    first = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = windows.join(first.select("a", "b", "first"), ["a", "b"]).where(place > F.col("first")).select("doc", "line").distinct()
    in_doc = Window.partitionBy("doc").orderBy("line")
    opens = F.coalesce(F.col("line") > F.lag("line").over(in_doc) + WINDOW, F.lit(True))
    return (
        later.withColumn("opens", opens.cast("int"))
        .withColumn("range", F.sum("opens").over(in_doc))
        .groupBy("doc", "range")
        .agg(F.min("line").alias("from"), (F.max("line") + WINDOW).alias("to"))
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("ranges"))
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines of repeated windows, and their number as ``removed_lines``.

    "Earlier" means a smaller id, or an earlier line of the same text.  Blanks
    around a line don't count.  Texts of fewer than three lines go if an earlier
    text has the same lines and no others.  A repeated line stays where its
    neighbours differ.  Null texts and rows with a null id stay as they are; of
    different texts that share an id, any may count as the earlier one, and equal
    rows keep equal texts.  A text may end up empty; no row is dropped.  A column
    named ``removed_lines`` is replaced.
    """
    key, ranges = fresh(docs, "cut_doc"), fresh(docs, "cut_ranges")
    cuts = repeated_ranges(line_windows(docs, doc_id, text)).toDF(key, ranges)
    # By its table, as a bare name inside a lambda reads the text that this call writes.
    lines = F.split(docs[text], "\n")
    # The window of a short text reaches beyond its last line.
    inside = lambda end: F.least(end, F.size(lines))
    opens = F.concat(F.array(F.lit(0)), F.transform(F.col(ranges)["to"], inside))
    closes = F.concat(F.col(ranges)["from"], F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(opens, closes, lambda a, b: F.slice(lines, a + 1, b - a)))
    removed = F.aggregate(ranges, F.lit(0), lambda n, r: n + inside(r["to"]) - r["from"])
    return (
        docs.join(cuts, (docs[doc_id] == cuts[key]["id"]) & (F.xxhash64(docs[text]) == cuts[key]["text"]), "left")
        .withColumns(
            {
                text: F.when(F.col(ranges).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
                "removed_lines": F.coalesce(removed, F.lit(0)),
            }
        )
        .drop(key, ranges)
    )
