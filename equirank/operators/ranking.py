"""Competition ranks, average-rank percentiles and exact quantiles at scale.

An unpartitioned window would put every candidate in one task. Instead each
ranking counts candidates per distinct value, maps each value to an
order-preserving bucket (its binary exponent and the top bits of its
mantissa, so the number of buckets is bounded whatever the data), prefix-sums
the table of bucket totals, and runs the ordered window only inside each
bucket over *distinct values*, so a heavily tied value is a single row. For a
value x within its partition:

    below(x) = candidates with a smaller value,  ties(x) = candidates equal to x
    rank     = n - below - ties + 1               (best first, ties share)
    percentile = (2 * below + ties + 1) / (2 * n)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equirank.functions.ratios import average_rank_percentile, fraction_digits
from equirank.operators.scoring import PLAIN_FRACTION, WEIGHTED_FRACTION

# Buckets per octave of the order-preserving bucket function, and the offset
# that keeps every positive value's bucket above zero (binary exponents of
# finite doubles lie in [-1075, 1024]).
OCTAVE_STEPS = 1024
_OFFSET = 1076 * OCTAVE_STEPS + 1


def order_bucket(value: Column, steps: int = OCTAVE_STEPS) -> Column:
    """A long that never decreases as the finite double ``value`` grows.

    Positive values map to ``exponent * steps + floor((mantissa - 1) * steps)``
    (shifted above zero), negative values mirror that below zero, and zero is
    0. Each octave holds ``steps`` buckets, so a bucket spans at most 1/steps
    of its value's magnitude and there are at most about 2 * 2100 * steps
    buckets in all. Rounding of log2 at an octave edge moves a value to the
    neighbouring expression of the same bucket number, so order is kept.
    """
    def positive(x: Column) -> Column:
        e = F.floor(F.log2(x))
        m = F.floor((x / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(float(steps)))
        return (e * F.lit(steps) + m + F.lit(_OFFSET)).cast("long")

    v = value.cast("double")
    return (F.when(v > 0, positive(v)).when(v < 0, -positive(-v))
            .otherwise(F.lit(0).cast("long")))


def value_positions(df: DataFrame, key: str, parts: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (parts, key): ties, below and n within ``parts``.

    Rows with a null key are ignored. The bucket table is bounded by the
    bucket function, so the prefix sum over it is cheap; the overall table is
    broadcast.
    """
    parts = list(parts)
    base = df.filter(F.col(key).isNotNull())
    counts = base.groupBy(*parts, key).agg(F.count(F.lit(1)).alias("ties"))
    counts = counts.withColumn("_bucket", order_bucket(F.col(key)))
    totals = counts.groupBy(*parts, "_bucket").agg(F.sum("ties").alias("_bucket_n"))
    in_part = Window.partitionBy(*parts)
    earlier = in_part.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *parts, "_bucket",
        F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_below_bucket"),
        F.sum("_bucket_n").over(in_part).alias("n"),
    )
    within = Window.partitionBy(*parts, "_bucket").orderBy(key).rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_below_in", F.coalesce(F.sum("ties").over(within), F.lit(0)))
    lookup = F.broadcast(totals) if not parts else totals
    out = counts.join(lookup, [*parts, "_bucket"])
    return out.select(*parts, key, F.col("ties").cast("long"),
                      (F.col("_below_bucket") + F.col("_below_in")).cast("long").alias("below"),
                      F.col("n").cast("long"))


@dataclass(frozen=True)
class RankSpec:
    """One ranking: by ``key`` descending, within ``part`` (None for overall).

    ``fraction`` names the numerator and denominator that ``key`` is the nearest
    double of. Rows then tie only if their fractions are equal.
    """

    key: str
    part: str | None
    rank_col: str
    percentile_col: str | None = None
    fraction: tuple[str, str] | None = None


def rank_columns(df: DataFrame, id_col: str, specs: Sequence[RankSpec],
                 steps: int = OCTAVE_STEPS) -> DataFrame:
    """Adds several rankings of ``df`` in one pass, without any preliminary job.

    The rows are stacked once per ranking as (ranking, part, key), and all
    rankings share one value-count aggregate, one bucket prefix sum and one
    window inside buckets; a final aggregate on ``id_col`` turns the stacked
    ranks back into columns, which are joined to ``df``. Keys are finite
    doubles. Different fractions can share the nearest double, so a value is the
    double and, where the ranking names a fraction, that fraction's digits.
    """
    entries = []
    for i, spec in enumerate(specs):
        part = F.col(spec.part).cast("string") if spec.part else F.lit(None).cast("string")
        digits = fraction_digits(*spec.fraction) if spec.fraction else F.lit(None)
        entries.append(F.struct(F.lit(i).alias("_rid"), part.alias("_part"),
                                F.col(spec.key).cast("double").alias("_key"),
                                digits.cast("array<long>").alias("_digits")))
    stacked = (df.select(id_col, F.explode(F.array(*entries)).alias("_e"))
               .select(id_col, "_e.*").filter(F.col("_key").isNotNull()))
    counts = (stacked.groupBy("_rid", "_part", "_key", "_digits").agg(F.count(F.lit(1)).alias("ties"))
              .withColumn("_bucket", order_bucket(F.col("_key"), steps)))
    totals = counts.groupBy("_rid", "_part", "_bucket").agg(F.sum("ties").alias("_bucket_n"))
    in_part = Window.partitionBy("_rid", "_part")
    earlier = in_part.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "_rid", "_part", "_bucket",
        F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_below_bucket"),
        F.sum("_bucket_n").over(in_part).alias("n"))
    within = Window.partitionBy("_rid", "_part", "_bucket").orderBy("_key", "_digits").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("_below_in", F.coalesce(F.sum("ties").over(within), F.lit(0)))
    totals = totals.select(F.col("_rid").alias("_trid"), F.col("_part").alias("_tpart"),
                           F.col("_bucket").alias("_tbucket"), "_below_bucket", "n")
    same_bucket = ((F.col("_rid") == F.col("_trid")) & F.col("_part").eqNullSafe(F.col("_tpart"))
                   & (F.col("_bucket") == F.col("_tbucket")))
    pos = counts.join(totals, same_bucket).select(
        F.col("_rid").alias("_prid"), F.col("_part").alias("_ppart"),
        F.col("_key").alias("_pkey"), F.col("_digits").alias("_pdigits"), "ties", "n",
        (F.col("_below_bucket") + F.col("_below_in")).alias("below"))
    on = ((F.col("_rid") == F.col("_prid")) & F.col("_part").eqNullSafe(F.col("_ppart"))
          & (F.col("_key") == F.col("_pkey")) & F.col("_digits").eqNullSafe(F.col("_pdigits")))
    ranked = stacked.join(pos, on).select(
        id_col, "_rid",
        (F.col("n") - F.col("below") - F.col("ties") + 1).cast("long").alias("_rank"),
        average_rank_percentile(F.col("below"), F.col("ties"), F.col("n")).alias("_pct"))
    wide = []
    for i, spec in enumerate(specs):
        wide.append(F.max(F.when(F.col("_rid") == i, F.col("_rank"))).alias(spec.rank_col))
        if spec.percentile_col:
            wide.append(F.max(F.when(F.col("_rid") == i, F.col("_pct"))).alias(spec.percentile_col))
    return df.join(ranked.groupBy(id_col).agg(*wide), id_col, "left")


def rank_items(scores: DataFrame) -> DataFrame:
    """Weighted and plain ranks, percentiles and rank differences, overall and by group."""
    base = scores.select("candidate_number", "candidate_group", "weighted_score", "unweighted_score",
                         *WEIGHTED_FRACTION, *PLAIN_FRACTION)
    out = rank_columns(base, "candidate_number", [
        RankSpec("weighted_score", None, "rank", "percentile", WEIGHTED_FRACTION),
        RankSpec("unweighted_score", None, "unweighted_rank", fraction=PLAIN_FRACTION),
        RankSpec("weighted_score", "candidate_group", "rank_by_group", "percentile_by_group", WEIGHTED_FRACTION),
        RankSpec("unweighted_score", "candidate_group", "unweighted_rank_by_group", fraction=PLAIN_FRACTION),
    ])
    return out.select(
        "candidate_number", "candidate_group", "weighted_score", "unweighted_score", "rank",
        "unweighted_rank", (F.col("unweighted_rank") - F.col("rank")).alias("rank_diff"),
        "percentile", "rank_by_group", "unweighted_rank_by_group",
        (F.col("unweighted_rank_by_group") - F.col("rank_by_group")).alias("rank_diff_by_group"),
        "percentile_by_group")


def top_movers(ranks: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates whose rank moved most, by |rank_diff| then candidate number."""
    order = [F.abs("rank_diff").desc(), F.col("candidate_number").asc()]
    top = ranks.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "candidate_number", "candidate_group", "rank", "unweighted_rank", "rank_diff")


def exact_quantiles(df: DataFrame, key: str, quantiles: Sequence[float]) -> DataFrame:
    """(quantile, value) with linear interpolation at position (n - 1) * q.

    Uses the distributed value positions: the element at 0-based position p
    is the distinct value whose [below, below + ties) contains p.
    """
    n = df.filter(F.col(key).isNotNull()).count()
    pos = value_positions(df, key)
    rows = []
    for i, q in enumerate(quantiles):
        p = (n - 1) * float(q)
        rows.append((float(q), i, p, int(p // 1), int(-(-p // 1))))
    targets = df.sparkSession.createDataFrame(
        rows, "quantile double, _qi int, _p double, _lo long, _hi long")

    def value_at(which: str) -> DataFrame:
        cond = (pos["below"] <= targets[which]) & (targets[which] < pos["below"] + pos["ties"])
        return pos.join(F.broadcast(targets), cond).select(
            "_qi", F.col(key).alias(f"_v{which}"))

    lo = value_at("_lo")
    hi = value_at("_hi")
    return (targets.join(lo, "_qi").join(hi, "_qi")
            .select("quantile", (F.col("_v_lo") + (F.col("_p") - F.col("_lo"))
                                 * (F.col("_v_hi") - F.col("_v_lo"))).alias("value")))


def approx_rank(df: DataFrame, key: str, points: int = 400) -> DataFrame:
    """Approximate competition rank without a shuffle of the ranked rows.

    About ``points`` quantiles of the values cut them into intervals. Rows at
    and between the cut points are counted exactly. A row at a cut point gets
    its exact rank, any other the middle rank of its interval, which is off by
    half the interval's rows at most: about n / (2 * points), whatever the
    values and however many are equal. Equal values get equal ranks, and a row
    with a null key a null rank.
    """
    shares = [i / points for i in range(points + 1)]
    found = df.agg(F.percentile_approx(F.col(key).cast("double"), shares, 25 * points)).first()[0]
    cuts = sorted(set(found or [0.0]))
    placed = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_value", outputCol="_interval",
                        handleInvalid="keep").transform(df.withColumn("_value", F.col(key).cast("double")))
    at_cut = F.array_contains(F.lit(cuts), F.col("_value"))
    placed = placed.withColumn("_place", F.when(F.col(key).isNotNull(), 2 * F.col("_interval") + F.when(at_cut, 0).otherwise(1)))
    above = Window.orderBy(F.col("_place").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (placed.where("_place is not null").groupBy("_place").agg(F.count(F.lit(1)).alias("_rows"))
             .select("_place", (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1 + F.when(
                 F.col("_place") % 2 == 1, F.floor((F.col("_rows") - 1) / 2)).otherwise(0)).cast("long").alias("approx_rank")))
    return placed.join(F.broadcast(ranks), "_place", "left").drop("_place", "_interval", "_value")


def extreme_raters(means: DataFrame, names: DataFrame, k: int = 5) -> DataFrame:
    """The k raters with the lowest and the k with the highest mean score, named from ``names``.

    Ties are broken by email. Each side is a distributed top-k; only the raters
    found are looked up in ``names`` (``member_email``, ``member_name``).
    """
    sides = []
    for side, score_order in (("lowest", F.col("avg_score").asc()),
                              ("highest", F.col("avg_score").desc())):
        order = [score_order, F.col("rater_email").asc()]
        sides.append(means.orderBy(*order).limit(k).select(
            F.lit(side).alias("side"),
            F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
            "rater_email", "avg_score", F.col("num_ratings").cast("long")))
    found = F.broadcast(sides[0].unionByName(sides[1]))
    named = names.select("member_email", "member_name").join(found, F.col("member_email") == F.col("rater_email"), "right")
    return named.select("side", "position", "rater_email", "member_name", "avg_score", "num_ratings")
