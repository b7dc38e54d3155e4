"""Mix the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words. All documents of a source have the same expected number of copies, target
over size. Running sums of the expected copies, shifted by one random offset for each source, place every document on a
number line, and a document is emitted once for each integer that its stretch crosses. Documents are lined up by size, so
long and short ones are drawn evenly and the words taken stay within about one longest document of the target.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import WORD, rank_in_group, same, stored, whole_row

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2.0
KEYS = ["doc_id", "source", "size"]


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Columns source, source_size and target, one row for each source of ``sizes`` (columns source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``total_share`` times all words. No target
    exceeds ``max_repeat`` times its source's size; what is cut off goes to the other sources by weight.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("nth"), F.lit(len(weights))).cast("int") + 1)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_room = everything.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("nth", F.row_number().over(by_name) - 1)
    rows = per_source.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(max_repeat)).alias("most"))
    rows = rows.withColumn("room", F.col("most") / F.col("weight"))
    # Fill from the source with the least room for its weight: it is capped if an even share by weight reaches its cap.
    level = lambda most, weight: (F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(most, F.lit(0.0))) / (F.sum("weight").over(everything) - F.coalesce(weight, F.lit(0.0)))
    rows = rows.withColumn("capped", F.col("room") <= level(F.sum("most").over(by_room), F.sum("weight").over(by_room)))
    capped = lambda c: F.sum(F.when(F.col("capped"), F.col(c))).over(everything)
    free = F.when(~F.col("capped"), F.least("most", F.col("weight") * level(capped("most"), capped("weight"))))
    return rows.select("source", "source_size", F.coalesce(free, F.col("most")).alias("target"))


def _places(docs: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float, seed: int) -> DataFrame:
    """Every row's ``place`` on its source's number line, with the ``expected`` copies of each row and the ``offset``."""
    sizes = stored(docs.select("doc_id", "source", _words().alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, total_share, max_repeat)
    before = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    classes = sizes.groupBy("source", "size").agg(F.count("*").alias("n")).select("source", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("smaller"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    classes = classes.withColumnsRenamed({"source": "s", "size": "z"}).join(targets, F.col("s").eqNullSafe(F.col("source"))).select("s", "z", "smaller", "source_size", "target", offset.alias("offset"))
    ranked = rank_in_group(sizes, ["source", "size"], ["doc_id"], "nth")
    placed = ranked.join(classes, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return placed.select(*KEYS, "source_size", "target", (F.col("smaller") + F.col("nth")).alias("place"), expected.alias("expected"), "offset")


def _copies(place: Column) -> Column:
    upto = lambda n: F.floor(n * F.col("expected") + F.col("offset"))
    return F.least(upto(place + 1) - upto(place), F.ceil("expected")).cast("long")


def draws(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT, seed: int = 42) -> DataFrame:
    """How often the mix takes each row of ``docs``: doc_id, source, size, source_size, target and copies.

    Reads columns doc_id, text and source of ``docs``. A null text has size 0. Repeated rows have places of their own on
    the line, so each is drawn by itself. The result depends on the rows and the seed only. No rows give no rows.
    """
    placed = _places(docs, weights, total_share, max_repeat, seed)
    return placed.select(*KEYS, "source_size", "target", _copies(F.col("place")).alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT, seed: int = 42) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as many times as it is drawn, with all its columns.

    Rows equal in doc_id, source and size lie side by side on the line; the order of their texts' hashes tells them apart.
    """
    placed = _places(docs, weights, total_share, max_repeat, seed)
    groups = placed.groupBy(*KEYS, "expected", "offset").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    rows = docs.select("doc_id", "source", _words().alias("size"), F.xxhash64("text").alias("text_hash"), whole_row(docs).alias("document"))
    single = groups.where((F.col("n") == 1) & (_copies(F.col("place")) > 0))
    taken = rows.join(single, same(rows, single, KEYS)).select("document", _copies(F.col("place")).alias("copies"))
    equal = groups.where("n > 1")
    if not equal.isEmpty():
        nth = F.row_number().over(Window.partitionBy(*[rows[k] for k in KEYS]).orderBy("text_hash")) - 1
        repeated = rows.join(equal, same(rows, equal, KEYS)).withColumn("place", F.col("place") + nth)
        taken = taken.union(repeated.select("document", _copies(F.col("place")).alias("copies")))
    return taken.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")
