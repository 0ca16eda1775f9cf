"""Delete runs of lines that repeat an earlier place, by winnowing over line hashes.

Of every ``window`` consecutive lines, the one with the smallest hash is a
fingerprint.  Two places that share ``window`` lines therefore share a
fingerprint, and only documents with a shared fingerprint are looked at again.
There, the positions of equal windows are joined, and each later one is a
match.  A match is extended both ways for as long as the neighbouring windows
match too.  The runs found are deleted; the earliest occurrence (by document
id, then position) stays.  Two lines that are frequent each, but never stood
side by side before, are no repeat.

A line of ``alone`` words or more is no chance repeat: it is a fingerprint and
a run of its own, whatever lines surround it.

Lines without a word are no lines of a run, but go with the run around them.
Defined results: a null text stays null, a text shorter than the window stays
as it is unless it is such a long line, repeated rows with the same id and text
are one document, and a text that is repeated from start to end becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

HAS_WORD = r"[^\x20\x09-\x0D]"
#: As many words at the start of a line; each is taken whole, so a long line is read no further.
MANY_WORDS = r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){%d}"


def _fingerprints(lines: Column, window: int) -> Column:
    """``lines`` with a flag on the minimum of every window and on long lines."""
    last = F.size(lines) - window

    def flagged(line: Column, i: Column) -> Column:
        starts = F.sequence(F.greatest(i - (window - 1), F.lit(0)), F.least(i, last))
        least = F.exists(starts, lambda start: F.array_min(F.slice(lines, start + 1, window)) == line)
        return F.struct(line["hash"].alias("hash"), i.alias("place"), line["at"].alias("at"),
                        line["long"].alias("long"), (line["long"] | ((last >= 0) & least)).alias("print"))

    return F.transform(lines, flagged)


def repeated_runs(docs: DataFrame, window: int, alone: int, id_col: str, text_col: str) -> DataFrame:
    """Line ranges to delete: ``key`` (a hash of id and text) and ``runs``, an array of first and last line."""
    split = F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(
        F.xxhash64(line).alias("hash"), i.alias("at"), line.rlike(HAS_WORD).alias("worded"),
        ((F.length(line) >= 2 * alone - 1) & line.rlike(MANY_WORDS % alone)).alias("long")))
    lines = F.transform(F.filter(split, lambda line: line["worded"]),
                        lambda line: F.struct(
        line["hash"].alias("hash"), line["at"].alias("at"), line["long"].alias("long")))
    hashed = docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("key"), lines.alias("lines"))
    searched = (F.size("lines") >= window) | F.exists("lines", lambda line: line["long"])
    hashed = stored(docs.sparkSession, hashed.where(searched), "line_hashes")
    # Written too: each later step would otherwise work out all windows again, in its filters as well.
    hashed = stored(docs.sparkSession, hashed.withColumn("lines", _fingerprints(F.col("lines"), window)), "line_prints")

    prints = hashed.select("key", F.explode(F.filter("lines", lambda line: line["print"])).alias("line")).select(
        "key", F.col("line.hash").alias("hash"))
    shared = prints.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    # Written, so that the join can split the rows of a fingerprint that very many documents have.
    shared = stored(docs.sparkSession, shared.select("hash"), "line_shared")
    matched = prints.join(shared, "hash", "left_semi").select("key").distinct()

    # Line numbers of each window, and a hash of all its lines; a long line is a window of one.
    def windowed(places: Column, size: int) -> Column:
        return F.transform(places, lambda i: F.struct(
            F.xxhash64(F.slice("lines.hash", i + 1, size)).alias("hash"), F.lit(size).alias("size"), i.alias("place"),
            F.get("lines", i)["at"].alias("first"), F.get("lines", i + (size - 1))["at"].alias("last")))

    starts = F.filter(F.col("lines.place"), lambda i: i <= F.size("lines") - window)
    long = F.transform(F.filter("lines", lambda line: line["long"]), lambda line: line["place"])
    windows = F.concat(windowed(starts, window), windowed(long, 1))
    windows = (hashed.join(matched, "key", "left_semi").select("doc", "key", F.inline(windows))
               .withColumn("here", F.struct("doc", "key", "place")))
    earliest = windows.groupBy("hash").agg(F.min("here").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    # Written, so that the join can split the rows of a window that very many documents have.
    earliest = stored(docs.sparkSession, earliest.drop("n"), "line_windows")
    # A repeated row has the same key and places; its windows count once.
    later = (windows.join(earliest, "hash").where("here > earliest")
             .groupBy("key", "size", "place").agg(F.min("first").alias("first"), F.min("last").alias("last")))
    order = Window.partitionBy("key", "size").orderBy("place")
    runs = (later.withColumn("run", F.col("place") - F.row_number().over(order))
            .groupBy("key", "size", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return runs.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, window: int = 2, alone: int = 50, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` with later repeated runs of lines deleted from the text; all other columns stay."""
    runs = repeated_runs(docs, window, alone, id_col, text_col)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("key"))
    kept = F.filter(F.split(F.col("row")[text_col], "\n"),
                    lambda line, i: ~F.exists("runs", lambda run: i.between(run["first"], run["last"])))
    text = F.when(F.col("runs").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    return rows.join(runs, "key", "left").select(
        *[text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
