"""Delete repeated runs of lines, keeping the first copy; DataFrame functions only.

A document is a sequence of line names (hashes).  As in building a suffix array by prefix
doubling, two neighbouring names make the name of twice as many lines, so after k
steps equal names mean equal runs of 2^k lines: an interval of the suffix array whose
common prefix has at least that length.  The names of its first and last 2^k lines tell
any longer run apart, without ranking all suffixes.

A run counts if it has ``min_words`` words.  Every such run is made up of
shortest ones, which start or end at each line and just reach that size; they are looked up,
and the copies that aren't the first are merged into maximal runs and deleted.

Lines without words take no part; they go with a shortest run around them.  Documents are ordered
by doc_id (null last), repeated rows by their place in the input.  A run repeated inside one
document goes as well.  Null texts stay null; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.rows import stored, word_count


def _run(frame: Window, names: list[str], ends: list[str]) -> Column:
    """Where the run in a window frame starts and ends, its size, and its name.

    Among very many runs, some 64-bit names of different runs agree; ``check``, the sum of other hashes, parts those.
    """
    size = F.count("*").over(frame)
    level = F.floor(F.log2(size)).cast("int")
    head = F.get(F.array(*[F.first(n).over(frame) for n in names]), level)
    tail = F.get(F.array(*[F.last(n).over(frame) for n in ends]), level)
    return F.struct(F.first("line").over(frame).alias("first"), F.last("line").over(frame).alias("last"),
                    F.sum("words").over(frame).alias("words"), F.xxhash64(size, head, tail).alias("name"),
                    F.sum("check").over(frame).alias("check"))


def repeated_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """The maximal runs of lines that are later copies: (row, first, last), lines from 0.

    ``documents`` has (row, doc_id, text).
    """
    lines = (documents.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "_line"))
             .withColumn("words", word_count("_line")).filter("words > 0")
             .select("row", "doc_id", "line", "words", F.xxhash64("_line").alias("name_0"),
                     F.hash("_line").alias("check")))
    order = Window.partitionBy("row").orderBy("line")
    lines = lines.withColumn("through", F.sum("words").over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    names = ["name_0"]
    while 2 ** len(names) <= min_words:  # every line has a word, so no run is longer
        step = 2 ** (len(names) - 1)
        names.append(f"name_{len(names)}")
        lines = lines.withColumn(names[-1], F.xxhash64(names[-2], F.lead(names[-2], step).over(order)))
    ends = [f"end_{k}" for k in range(len(names))]
    lines = lines.withColumns({e: F.lag(n, 2 ** k - 1).over(order)
                               for k, (n, e) in enumerate(zip(names, ends))})
    lines = lines.withColumn("until", F.col("through") - F.col("words"))
    from_here = Window.partitionBy("row").orderBy("until").rangeBetween(0, min_words - 1)
    to_here = Window.partitionBy("row").orderBy("through").rangeBetween(1 - min_words, 0)
    runs = stored(
        lines.withColumn("from_here", _run(from_here, names, ends))
        .withColumn("to_here", _run(to_here, names, ends))
        .select("row", "doc_id", F.explode(F.array_distinct(F.array("from_here", "to_here"))).alias("run"))
        .select("row", "doc_id", "run.*").filter(F.col("words") >= min_words)
        .select("row", "first", "last", "name", "check",
                F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "first").alias("place")), "runs")
    firsts = (runs.groupBy("name", "check").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    copies = runs.join(firsts, ["name", "check"]).filter("place > first_place").select("row", "first", "last")
    before = Window.partitionBy("row").orderBy("first", "last").rowsBetween(
        Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    return (copies.withColumn("opens", opens.cast("int"))
            .withColumn("region", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "region").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("region"))


def without_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` in their own columns plus ``n_lines`` and ``n_removed``, later copies deleted."""
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    runs = repeated_runs(rows.select(F.col("_row").alias("row"), "doc_id", "text"), min_words)
    cuts = runs.groupBy(F.col("row").alias("_row")).agg(
        F.collect_list(F.struct("first", "last")).alias("_cuts"),
        F.sum(F.col("last") - F.col("first") + 1).alias("_removed"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists(
        "_cuts", lambda cut: (i >= cut["first"]) & (i <= cut["last"])))
    own = [F.col(c) for c in documents.columns if c not in ("text", "n_lines", "n_removed")]
    return (rows.join(cuts, "_row", "left")
            .select(*own, F.when(F.col("_cuts").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
                    F.coalesce("_removed", F.lit(0)).cast("int").alias("n_removed")))
