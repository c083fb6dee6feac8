"""Benchmark passages in training documents, found by spaced seeds, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sinks.storage import freeze

# Word positions that count (1) or are ignored (0); a changed word spoils only the seeds that read it.
MASKS = ("11011011", "10110111", "11101101")
MISMATCH_COST = 2
# An item also counts as copied when this percentage of all its words is equal; a shorter one than a mask must be whole.
LEAST_PERCENT = 80
LONGEST_RUN = 3
# Two runs that agree on one alignment of the texts, or one masked seed, are worth a closer look.
LEAST_SHARED = 2
MOST_BROADCAST_SEEDS = 2_000_000


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_score: int = 12, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``contaminated``, ``item_id`` and ``score`` of its best benchmark match.

    Words are runs of letters and digits, in lower case. Seeds hash the counted
    positions of each mask at every word; a seed shared with a benchmark item
    gives an alignment of the two texts. Along it every equal word scores 1 and
    every other one costs 2, and the best stretch counts: 12 equal words in a
    row reach the default, and so do 14 around one changed word.

    A copy of a whole item also counts, whatever its score, if 80 % of the
    item's words are equal; an item of fewer than eight words must occur
    unchanged. Each changed word spoils at most three of the item's runs of three
    words, so of any ``3 * changed + 2`` runs two stay intact. The item's rarest
    ones are seeds too, and two of them must agree before texts are compared: a
    stock phrase of up to six words that opens many items of 16 words or more leads nowhere.
    Ties go to the smallest item id.

    Null and empty texts match nothing (``score`` 0, ``item_id`` null). Rows with
    equal ids share a result, nulls among them. The seeds of the benchmark are
    broadcast while they are few, and joined by shuffle beyond that.
    """
    items = freeze(benchmark.select(F.col(item_col).alias("item_id"), _words(item_text_col).alias("item_words"))
                   .distinct(), "benchmark-words")
    texts = docs.select(F.col(id_col).alias("id"), _words(text_col).alias("words"))
    hits = freeze(_alignments(texts, items), "seed-hits")

    found = texts.join(hits.select("id").distinct(), texts["id"].eqNullSafe(hits["id"]), "left_semi")
    aligned = hits.withColumnRenamed("id", "hit_id").join(found, F.col("hit_id").eqNullSafe(F.col("id"))).join(
        items, "item_id")
    scored = aligned.select("id", "item_id", F.size("item_words").alias("n"), _best_stretch().alias("found")).select(
        "id", "item_id", "n", "found.equal", F.col("found.best").alias("score"))
    scored = scored.where((F.col("score") >= F.least(F.lit(least_score), F.col("n"))) |
                          (F.col("equal") >= F.col("n") - _may_change(F.col("n"))))
    best = scored.groupBy(F.col("id").alias("best_id"), F.lit(True).alias("contaminated")).agg(
        F.max(F.struct("score", (-F.col("item_id")).alias("minus"))).alias("best"))
    return docs.select(id_col).join(best, F.col(id_col).eqNullSafe(F.col("best_id")), "left").select(
        id_col, F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
        (-F.col("best.minus")).alias("item_id"), F.coalesce("best.score", F.lit(0)).alias("score"))


def _alignments(texts: DataFrame, items: DataFrame) -> DataFrame:
    """(``id``, ``item_id``, ``shift``): where a text and an item share enough seeds to be compared word by word."""
    # One position per item and masked seed is enough: a repeated one gives the same alignments, shifted.
    masked = _seeds(items, "item_words", "item_id").groupBy("seed", "item_id").agg(
        F.min("at").alias("item_at"), F.lit(LEAST_SHARED).alias("weight"))
    runs = freeze(_whole_item_runs(items), "benchmark-runs")
    lengths = sorted(r["length"] for r in runs.select("length").distinct().collect())  # three at most
    seeds = freeze(masked.union(runs.select("seed", "item_id", "item_at", "weight")), "benchmark-seeds")
    if seeds.count() <= MOST_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    shared = _seeds(texts, "words", "id", lengths).join(seeds, "seed")
    return shared.groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.sum("weight").alias("shared")).where(F.col("shared") >= LEAST_SHARED).drop("shared")


def _words(text_col: str) -> Column:
    """Hashes of the text's words."""
    return F.transform(F.filter(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), lambda w: w != ""),
                       lambda w: F.xxhash64(w))


def _may_change(n: Column) -> Column:
    """How many of an item's ``n`` words may differ in a copy of the whole item."""
    return F.when(n < len(MASKS[0]), 0).otherwise(F.floor(n * (100 - LEAST_PERCENT) / 100)).cast("int")


def _run(words: str, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(len(MASKS) + length), *[F.get(F.col(words), at + j) for j in range(length)])


def _whole_item_runs(items: DataFrame) -> DataFrame:
    """(``item_id``, ``length``, ``item_at``, ``seed``, ``weight``) of the runs of which a copy of the whole item keeps two.

    An item has the runs that the fewest items share. One of three words or fewer is a single run, which is enough alone.
    """
    n = F.size("item_words")
    length = F.least(n, F.lit(LONGEST_RUN))
    runs = items.where(n > 0).select("item_id", "item_words", length.alias("length"), F.explode(
        F.sequence(F.lit(0), n - length)).alias("item_at"))
    seed = F.coalesce(*[F.when(F.col("length") == k, _run("item_words", F.col("item_at"), k))
                        for k in range(1, LONGEST_RUN + 1)])
    runs = runs.select("item_id", "length", "item_at", seed.alias("seed"), n.alias("n"))
    common = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("uses"))
    rarest = Window.partitionBy("item_id", "n").orderBy("uses", "item_at")
    ranked = runs.join(common, "seed").withColumn("rank", F.row_number().over(rarest))
    weight = F.when(F.col("n") <= LONGEST_RUN, LEAST_SHARED).otherwise(1)
    return ranked.where(F.col("rank") <= LONGEST_RUN * _may_change(F.col("n")) + LEAST_SHARED).select(
        "item_id", "length", "item_at", "seed", weight.alias("weight"))


def _seeds(rows: DataFrame, words: str, id_col: str, lengths: list[int] | None = None) -> DataFrame:
    """(``id_col``, ``seed``, ``at``): every mask, and every run of one of the ``lengths``, at every word where it fits."""
    span = len(MASKS[0])
    shortest = min([span, *(lengths or [])])
    long_enough = rows.where(F.size(words) >= shortest)

    def at(i: Column) -> Column:
        # What reaches past the end hashes fewer words, and so equals no seed that fits.
        masked = [F.xxhash64(F.lit(k), *[F.get(F.col(words), i + j) for j, bit in enumerate(mask) if bit == "1"])
                  for k, mask in enumerate(MASKS)]
        return F.array(*masked, *[_run(words, i, length) for length in lengths or []])

    spread = long_enough.select(id_col, F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size(words) - shortest), at)).alias("at", "seeds"))
    return spread.select(id_col, "at", F.explode("seeds").alias("seed"))


def _best_stretch() -> Column:
    """Of the alignment of ``words`` and ``item_words``: the highest score of any stretch, and the number of equal words."""
    first = F.greatest(-F.col("shift"), F.lit(0))  # the first item word that lies within the document
    equal = F.zip_with(F.slice("item_words", first + 1, F.size("item_words")),
                       F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("item_words") - first),
                       lambda a, b: F.coalesce(a == b, F.lit(False)))

    def extend(state: Column, same: Column) -> Column:
        now = F.greatest(state["now"] + F.when(same, 1).otherwise(-MISMATCH_COST), F.lit(0))
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"),
                        (state["equal"] + F.when(same, 1).otherwise(0)).alias("equal"))

    return F.aggregate(equal, F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"), F.lit(0).alias("equal")), extend)
