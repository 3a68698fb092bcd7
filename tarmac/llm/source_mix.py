"""Mixing sources to target weights by pivotal rounding in a distributed reduction tree.

A source whose target is p times its size takes each document p times on average: the whole
part of p for certain, the rest as a fraction to be rounded. Two fractional documents at a time
exchange words until one of them is taken or left; the other carries the remainder on. The
words taken stay the same in each exchange, so a source misses its target by less than its last
undecided document. Documents meet in small random blocks; what remains of each block meets
in the next level's blocks, until one document per source is left. Random choices come from
hashes of ids, so a rerun decides alike under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import read

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per source with its documents, words and target words.

    Sources in code-point order (null last) take the weights in turn and share the words of all. No
    target exceeds `most_copies` times its source; the excess goes to the others by weight. That is one
    common level: every source gets min(cap, level * weight). With sources in order of cap / weight, the
    level follows from running sums. The windows sort one light row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("units"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    cap = F.lit(most_copies) * F.col("source_size")
    fullest_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    below_cap = F.col("left_words") * F.col("weight") <= F.col("cap") * F.col("left_weight")
    return (
        per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("cap", cap)
        .withColumn("place", F.row_number().over(fullest_first))
        .withColumn("left_words", F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("left_weight", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        # the first source that stays below its cap sets the level of all
        .withColumn("level", F.min(F.when(below_cap, F.struct("place", F.col("left_words") / F.col("left_weight")))).over(everyone)["col2"])
        .select("source", "source_size", "units", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _exchange(total: Column, item: Column) -> Column:
    """Let the carried document and the next one trade words until one is whole; decide that one."""
    a, b = total["carried"], item
    gain = F.least((1 - a["part"]) * a["words"], b["part"] * b["words"])
    loss = F.least(a["part"] * a["words"], (1 - b["part"]) * b["words"])
    up = a["luck"] * (gain + loss) < loss  # chosen with this chance, no document's expected copies change
    moved = F.when(up, gain).otherwise(-loss)
    # Which of the two becomes whole follows from the smaller limit, not from rounded arithmetic.
    carried_ends = F.when(up, (1 - a["part"]) * a["words"] <= b["part"] * b["words"]).otherwise(a["part"] * a["words"] <= (1 - b["part"]) * b["words"])

    def renewed(x: Column, part: Column) -> Column:
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
        return F.struct(x["words"].alias("words"), x["luck"].alias("luck"), x["doc_id"].alias("doc_id"), x["size"].alias("size"), part.alias("part"))

    done = F.when(carried_ends, renewed(a, F.when(up, 1.0).otherwise(0.0))).otherwise(renewed(b, F.when(up, 0.0).otherwise(1.0)))
    rest = F.when(carried_ends, renewed(b, b["part"] - moved / b["words"])).otherwise(renewed(a, a["part"] + moved / a["words"]))
    return F.struct(rest.alias("carried"), F.concat(total["done"], F.array(done)).alias("done"))


def round_copies(units: DataFrame, most_units: int, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """(source, doc_id, size, extra): whether each unit's fraction is taken.

    `units` has source, doc_id, size, words, part (its fraction, 0 to 1) and units (how many its source has).
    """
    decided, level, blocks = None, 0, F.col("units")
    while True:
        blocks = F.ceil(blocks / block)
        most_units = -(-most_units // block)
        luck = F.xxhash64(F.lit(seed), F.lit(level), "doc_id", "size", "source")
        items = F.collect_list(F.struct("words", ((luck.bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)).alias("luck"), "doc_id", "size", "part"))
        # large documents first: what is left at the end of a block is small
        ordered = F.reverse(F.array_sort(items))
        reduced = (
            units.groupBy("source", "units", F.pmod(F.xxhash64(F.lit(seed + 1), F.lit(level), "doc_id", "size"), blocks).alias("block"))
            .agg(ordered.alias("items"))
            .select("source", "units", F.aggregate(
                F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))),
                F.struct(F.col("items")[0].alias("carried"), F.slice("items", 1, 0).alias("done")),
                _exchange,
            ).alias("state"))
            .checkpoint()
        )
        done = reduced.select("source", F.explode("state.done").alias("x")).select("source", "x.doc_id", "x.size", (F.col("x.part") >= 0.5).alias("extra"))
        decided = done if decided is None else decided.unionByName(done)
        units = reduced.select("source", "units", "state.carried.*")
        if most_units <= 1:
            # the last of each source goes to the nearer whole number
            return decided.unionByName(units.select("source", "doc_id", "size", (F.col("part") >= 0.5).alias("extra")))
        level += 1


def mix_sources(docs: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, one row per row of `docs`.

    `docs` has doc_id, source and text; other columns are ignored. Sizes are words. A null or empty text has no
    words and is never taken; a null source is a source. Rows that agree in doc_id, source and size are
    decided together. An empty table gives an empty result.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes, weights, most_copies).checkpoint()
    most_units = targets.agg(F.max("units")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same_source = sizes["source"].eqNullSafe(targets["source"])
    rated = (
        sizes.join(targets, same_source).select(sizes["doc_id"], sizes["source"], "size", "source_size", "units", "target", rate.alias("rate"))
    )
    units = (
        rated.where("size > 0").groupBy("source", "units", "rate", "doc_id", "size").count()
        .select("source", "units", "doc_id", "size", (F.col("count") * F.col("size")).cast("double").alias("words"), (F.col("rate") - F.floor("rate")).alias("part"))
    )
    extra = round_copies(units, most_units, seed).alias("e")
    r = rated.alias("r")
    same = F.col("r.doc_id").eqNullSafe(F.col("e.doc_id")) & F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.size") == F.col("e.size"))
    copies = F.when(F.col("r.size") > 0, F.floor("rate") + F.coalesce(F.col("extra"), F.lit(False)).cast("long")).otherwise(0)
    return r.join(extra, same, "left").select("r.doc_id", "r.source", "r.size", "source_size", "target", copies.cast("long").alias("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each row of `docs` as often as `mix` takes it, with the columns of `docs`."""
    taken = mix.where("copies > 0").groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies")).alias("m")
    d = docs.select(F.struct("*").alias("row"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).alias("d")
    same = F.col("d.row.doc_id").eqNullSafe(F.col("m.doc_id")) & F.col("d.row.source").eqNullSafe(F.col("m.source")) & (F.col("d.size") == F.col("m.size"))
    return d.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, with the words and target of its source."""
    mix = mix_sources(read(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
