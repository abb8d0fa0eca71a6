"""Mixing sources to target weights along a low-discrepancy schedule.

Every slot of the mix is a golden-ratio point; the source whose share of the unit interval holds the point fills the
slot. Any stretch of the mix therefore keeps close to the target weights. Slot r of a source takes the r-th of its
equal blocks of words, from documents in a fixed shuffled order that starts again when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.words import stored, word_count

MOST_REPEATS = 3
_GOLDEN = 0.6180339887498949
_CHUNK = 1 << 16


def targets(sizes: list[int], weights: list[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Share the sum of all sizes by weight, no source above `most_repeats` times its size; excess is shared again."""
    shares, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[k] for k in free)
        over = {k for k in free if weights[k] * unit > most_repeats * sizes[k]}
        for k in over or free:
            shares[k] = float(most_repeats * sizes[k]) if over else weights[k] * unit
        left -= sum(shares[k] for k in over)
        free = free - over if over else set()
    return shares


def _row_hash() -> Column:
    """The shuffled order of documents; equal rows are interchangeable."""
    return F.xxhash64(F.lit("mix"), F.col("doc_id").cast("long"), "text")


def _running(df: DataFrame, group: str, part: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Sum of `amount` over all earlier rows of the group, by part and order within the part.

    Only per-part totals are summed over a whole group, so a large group is spread over its parts.
    """
    totals = df.groupBy(group, part).agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_inner", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return inner.join(offsets, [group, part]).withColumn(name, F.col("_inner") + F.col("_offset")).drop("_inner", "_offset")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), block_words: int = 256, parts: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The mix of a table with doc_id, text and source, as two DataFrames.

    The first has one row per document row: doc_id, row_hash, source, size, source_size, target and start, its place in the
    shuffled source. The second has the pieces of the mix: slot, source, start, first_word and end_word of the
    document that has this place. Sources are sorted by code point, null last, and get the weights in turn. Documents
    without words, null texts included, have no pieces. Repeated rows are documents of their own. An empty table
    gives two empty results. The number of sources must fit in memory; the number of documents need not.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        _row_hash().alias("row_hash"),
    )
    sized = stored(sized)
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    found = sorted(found, key=lambda row: (row["source"] is None, (row["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [row["source_size"] for row in found]
    wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(found))]) if sum(sizes) else [0.0] * len(found)
    spark, total = docs.sparkSession, sum(wanted)

    ends, reached = [], 0.0
    for share in wanted:
        reached += share
        ends.append(reached / total if total else 0.0)
    count = int(total // block_words)
    rows = [(k, row["source"], size, share, start, end) for k, (row, size, share, start, end) in enumerate(zip(found, sizes, wanted, [0.0, *ends], ends, strict=False))]
    plan = spark.createDataFrame(rows, "k int, source string, source_size long, target double, low double, high double")

    points = spark.range(count).withColumn("point", F.col("id") * F.lit(_GOLDEN) - F.floor(F.col("id") * F.lit(_GOLDEN)))
    edges = F.array(*[F.lit(end) for end in ends[:-1]]) if len(ends) > 1 else F.array().cast("array<double>")
    slots = points.select(F.col("id").alias("slot"), F.size(F.filter(edges, lambda end: end <= F.col("point"))).alias("k"))
    # A source too small for any point gets one slot at the end.
    hit = slots.groupBy("k").count()
    missing = plan.where("target >= 1").join(hit, "k", "left_anti").select((F.col("k") + F.lit(count)).alias("slot"), "k")
    slots = slots.union(missing).withColumn("part", F.floor(F.col("slot") / _CHUNK))
    ranked = _running(slots, "k", "part", ["slot"], F.lit(1), "rank")
    filled = slots.groupBy("k").agg(F.count("*").alias("slots"))
    plan = plan.join(F.broadcast(filled), "k", "left").withColumn("block", F.ceil(F.floor("target") / F.col("slots")))

    placed = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    placed = placed.withColumn("part", F.pmod(F.col("row_hash"), F.lit(parts)))
    placed = stored(_running(placed, "k", "part", ["row_hash", "doc_id", "size"], F.col("size"), "start").drop("part"))

    # Time round `turn`, the document lies at start + turn * source_size of the words that the source gives.
    turns = placed.where("size > 0 and slots > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
    turns = turns.withColumn("from", F.col("start") + F.col("turn") * F.col("source_size"))
    turns = turns.withColumn("to", F.least(F.col("from") + F.col("size"), F.floor("target"))).where("from < to")
    cut = turns.withColumn("rank", F.explode(F.sequence(F.floor(F.col("from") / F.col("block")), F.floor((F.col("to") - 1) / F.col("block")))))
    pieces = cut.join(ranked.select("k", "rank", "slot"), ["k", "rank"]).select(
        "slot", "source", "start",
        (F.greatest("from", F.col("rank") * F.col("block")) - F.col("from")).alias("first_word"),
        (F.least("to", (F.col("rank") + 1) * F.col("block")) - F.col("from")).alias("end_word"),
    )
    return placed.select("doc_id", "row_hash", "source", "size", "source_size", "target", "start"), pieces


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per document row of a mix, the words that the mix takes from it, repeats counted."""
    taken = pieces.groupBy("source", "start").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    some, none = documents.where("size > 0").alias("d"), documents.where("size = 0")
    same = F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.start") == F.col("t.start"))
    columns = ["doc_id", "size", "source_size", "target"]
    counted = some.join(taken.alias("t"), same, "left").select(*(f"d.{c}" for c in columns), F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return counted.union(none.select(*columns, F.lit(0).cast("long").alias("taken")))


def passages(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """The text of the mix: slot, doc_id, source, first_word and the passage with the white space before its words.

    A document's pieces are gathered as numbers only and cut from its text in one pass.
    """
    documents, pieces = mix(docs, weights)
    cuts = pieces.groupBy("source", "start").agg(F.collect_list(F.struct("slot", "first_word", "end_word")).alias("cuts")).alias("c")
    placed = documents.where("size > 0").alias("d")
    same = F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.start") == F.col("c.start"))
    texts = docs.select(_row_hash().alias("row_hash"), "text").dropDuplicates(["row_hash"])
    cut = placed.join(cuts, same).select("d.doc_id", "d.source", "d.row_hash", "c.cuts").join(texts, "row_hash")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    spread = cut.select("doc_id", "source", "cuts", words.alias("words"))
    passage = F.transform(
        "cuts",
        lambda piece: F.struct(
            piece["slot"].alias("slot"),
            piece["first_word"].alias("first_word"),
            F.array_join(F.slice("words", (piece["first_word"] + 1).cast("int"), (piece["end_word"] - piece["first_word"]).cast("int")), "").alias("text"),
        ),
    )
    return spread.select("doc_id", "source", F.explode(passage).alias("piece")).select("piece.slot", "doc_id", "source", "piece.first_word", "piece.text")
