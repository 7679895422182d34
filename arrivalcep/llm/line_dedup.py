"""Remove runs of lines that repeat across documents, with DataFrame functions only.

Every run of two or more lines that stands earlier (by id, then by place) is
removed.  Two adjacent lines are the shortest such run, and all longer ones
consist of them, so each pair of adjacent lines is looked up.  What stays still
has every line at its first place.

Each text is also cut into chunks of lines where a rolling hash over two line
hashes has a local minimum.  A cut depends on the lines around it alone, so a
passage is cut alike wherever it stands, and insertions before it shift
nothing.  A repeated chunk stands for all pairs in it, so only pairs at the
edges of a passage, or in one too short to hold a chunk, need texts of their
own.  Lines are removed after their bytes have been compared with the first
ones.

Only hashes are shuffled to find repeats.  The texts move once to meet their
list of repeats, and once for the first texts of these.

Runs without a letter or digit, such as blank lines or a closing brace and a
blank line, are formatting and stay, unless they are part of a longer repeat.

Odd input: null and empty texts and texts of one line stay as they are; rows
without an id are left out, and rows that repeat an id count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.llm.documents import fresh_name, let, one_row_per_id


def runs_of_lines(lines: Column) -> Column:
    """``array<struct<start, end, hash, chunk>>``: chunks and adjacent pairs of an array of lines; ``end`` is exclusive.

    Those without a letter or digit are left out.
    """

    def cuts(rolled: Column) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.size(rolled) - 1),
            lambda i: (i >= 2) & (i <= F.size(rolled) - 2)
            & (F.get(rolled, i) < F.get(rolled, i - 1)) & (F.get(rolled, i) <= F.get(rolled, i + 1)),
        )

    def chunks(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda a, k: let(
                F.coalesce(F.get(starts, k + 1), F.size(lines)),
                lambda b: F.struct(
                    a.alias("start"), b.alias("end"), F.xxhash64(F.slice(lines, a + 1, b - a)).alias("hash"), F.lit(True).alias("chunk"),
                ),
            ),
        )

    def pairs(rolled: Column) -> Column:
        both = F.transform(rolled, lambda x, i: F.struct(
            (i - 1).alias("start"), (i + 1).alias("end"), x.alias("hash"), F.lit(False).alias("chunk"),
        ))
        return F.slice(both, 2, F.size(rolled))

    def with_words(runs: Column) -> Column:
        return let(F.transform(lines, lambda line: line.rlike(r"[\p{L}\p{N}]")), lambda worded: F.filter(
            runs, lambda r: F.exists(F.slice(worded, r["start"] + 1, r["end"] - r["start"]), lambda has: has)
        ))

    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return let(hashes, lambda h: let(
        F.transform(h, lambda x, i: F.xxhash64(F.get(h, i - 1), x)),
        lambda rolled: with_words(F.concat(let(F.concat(F.array(F.lit(0)), cuts(rolled)), chunks), pairs(rolled))),
    ))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _joined(lines: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, end - start), "\n")


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None
) -> DataFrame:
    """``docs`` without repeated runs of lines in their texts; all columns stay.

    ``removed_col`` names a further column with the number of removed lines.
    """
    docs = one_row_per_id(docs, id_col, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = (
        texts.where(F.contains("text", F.lit("\n")))
        .select("id", F.inline(let(_lines(F.col("text")), runs_of_lines))).where("end - start >= 2").checkpoint()
    )
    firsts = runs.groupBy("hash", "chunk").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.count("*").alias("n"))
    again = runs.join(firsts.where("n > 1").drop("n"), ["hash", "chunk"]).where("id <> first.id or start <> first.start")
    again = _without_covered_pairs(again).checkpoint()
    firsts = again.groupBy("hash", "chunk").agg(F.first("first").alias("first")).select("hash", "chunk", "first.*")
    wanted = firsts.groupBy("id").agg(F.collect_list(F.struct("hash", "chunk", "start", "end")).alias("wanted"))
    first_texts = texts.join(wanted, "id").select(
        F.inline(let(_lines(F.col("text")), lambda lines: F.transform("wanted", lambda w: F.struct(
            w["hash"].alias("hash"), w["chunk"].alias("chunk"), _joined(lines, w["start"], w["end"]).alias("first_text"),
        )))),
    )
    repeats = again.join(first_texts, ["hash", "chunk"]).groupBy("id").agg(
        F.collect_list(F.struct("start", "end", "first_text")).alias("repeats")
    )
    key, found, out = (fresh_name(docs, n) for n in ("id", "repeats", "cleaned"))
    repeats = repeats.select(F.col("id").alias(key), F.col("repeats").alias(found))
    cleaned = F.when(F.col(found).isNotNull(), let(_lines(F.col(text_col)), lambda lines: _cleaned(lines, F.col(found))))
    joined = docs.join(repeats, F.col(id_col) == F.col(key), "left").withColumn(out, cleaned)
    text = F.when(F.col(found).isNull(), F.col(text_col)).otherwise(F.col(out)["text"])
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if removed_col:
        columns.append(F.coalesce(F.col(out)["removed"], F.lit(0)).alias(removed_col))
    return joined.select(*columns)


def _without_covered_pairs(repeats: DataFrame) -> DataFrame:
    """Repeated chunks, and those repeated pairs of which a line is in no repeated chunk."""
    by_start = Window.partitionBy("id").orderBy("start")
    chunk_end = lambda ahead: F.coalesce(
        F.max(F.when(F.col("chunk"), F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, ahead)), F.lit(0)
    )
    marked = repeats.withColumn("end_1", chunk_end(0)).withColumn("end_2", chunk_end(1))
    return marked.where("chunk or end_1 <= start or end_2 <= start + 1").drop("end_1", "end_2")


def _cleaned(lines: Column, repeats: Column) -> Column:
    """What stays of ``lines``: the stretches between the runs whose bytes equal their first text."""
    same = F.array_sort(F.transform(
        F.filter(repeats, lambda r: _joined(lines, r["start"], r["end"]) == r["first_text"]),
        lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")),
    ))

    def stretches(gone: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), F.transform(gone, lambda r: r["end"]))
        kept = F.flatten(F.transform(
            begins, lambda a, k: F.slice(lines, a + 1, F.greatest(F.coalesce(F.get(gone, k)["start"], F.size(lines)) - a, F.lit(0)))
        ))
        return F.struct(F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("removed"))

    return let(same, stretches)
