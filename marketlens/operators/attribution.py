"""Attribution of orders to marketing channels from pools of modelled clicks.

Days are independent, so every step is keyed by day: pools are built by exploding
each day's clicks onto the next days (a bounded date-range join written as an
equi-join on shifted days), per-day quotas are small aggregates, and the choice of
channel is a repeatable keyed hash of the order id — the same on any partitioning and
on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import date_id, date_of_id, keyed_bits, keyed_uniform
from marketlens.operators.ranking import rank_in_group
from marketlens.session import ScratchTables

ORGANIC = "Direct/Organic"

# Look-back weights of the click pool, scaled to integers: a day's own clicks count 6/6,
# the previous day's 3/6 (a half) and the day before that 2/6 (a third).
LOOKBACK_SIXTHS = (6, 3, 2)

# Column order of the click matrix for the standard channels; others follow by name.
DEFAULT_CHANNEL_ORDER = ("Facebook_Ads", "Google_Search", "Influencer_Instagram",
                         "Email_Marketing", "Organic_SEO")


def lookback_pool(marketing: DataFrame, sixths: tuple[int, ...] = LOOKBACK_SIXTHS) -> DataFrame:
    """pool(d, ch) = Σ_lag clicks(d − lag, ch) / (lag + 1), calendar days, lags 0..2.

    Kept exactly as the integer ``pool6`` = 6 × pool. Rows with a positive pool only,
    including the days just after a channel's last clicks.
    """
    w = F.array(*[F.lit(int(x)) for x in sixths])
    src = marketing.where(F.col("clicks") > 0).select(
        "date_id", "channel", "clicks", F.posexplode(w).alias("lag", "w"))
    shifted = src.select(
        date_id(F.date_add(date_of_id("date_id"), F.col("lag"))).alias("date_id"), "channel",
        (F.col("clicks") * F.col("w")).alias("c6"),
    )
    g = shifted.groupBy("date_id", "channel").agg(F.sum("c6").cast("long").alias("pool6"))
    return g.where("pool6 > 0").select("date_id", "channel", (F.col("pool6") / F.lit(6.0)).alias("pool"), "pool6")


def click_inventory(marketing: DataFrame, channels: list[str]) -> DataFrame:
    """Day × channel matrix of clicks (clicks > 0 rows only), 0 where a channel had none."""
    m = marketing.where(F.col("clicks") > 0)
    aggs = [F.coalesce(F.sum(F.when(F.col("channel") == c, F.col("clicks"))), F.lit(0)).cast("long").alias(c)
            for c in channels]
    return m.groupBy("date_id").agg(*aggs)


def order_channels(channel_names: list[str]) -> list[str]:
    known = [c for c in DEFAULT_CHANNEL_ORDER if c in channel_names]
    return known + sorted(c for c in channel_names if c not in DEFAULT_CHANNEL_ORDER)


def daily_quota(orders_per_day: DataFrame, pool: DataFrame) -> DataFrame:
    """Per order day: n orders, pool total T (as 6T), channel cut points and the paid quota.

    quota = 0 if T < 1, n if T >= n, else floor(T). ``cuts`` holds (channel, hi) with hi
    the running sum of pool6 in channel-name order, for the weighted draw.
    """
    w = Window.partitionBy("date_id").orderBy("channel").rowsBetween(Window.unboundedPreceding, 0)
    cum = pool.select("date_id", "channel", "pool6", F.sum("pool6").over(w).alias("hi"))
    per_day = cum.groupBy("date_id").agg(
        F.sum("pool6").alias("t6"),
        F.sort_array(F.collect_list(F.struct("hi", "channel"))).alias("cuts"),
    )
    j = orders_per_day.join(per_day, "date_id", "left")
    t6 = F.coalesce(F.col("t6"), F.lit(0).cast("long"))
    n = F.col("n")
    quota = (F.when(t6 < 6, F.lit(0).cast("long"))
             .when(t6 >= n * 6, n)
             .otherwise(F.expr("coalesce(t6, 0) div 6")))
    return j.select("date_id", "n", t6.alias("t6"), "cuts", quota.alias("quota"))


def attribute_weighted(fact: DataFrame, marketing: DataFrame, seed: int = 42,
                       scratch: ScratchTables | None = None) -> DataFrame:
    """One channel per distinct order, drawn from the day's three-day click pool.

    The day's first ``quota`` orders by ascending order_id each draw a channel with
    probability pool / T, independently (with replacement); the rest are Direct/Organic.
    Ranking is only needed on days where the pool covers some but not all orders. With
    ``scratch``, the table of days is written there and broadcast, so that orders aren't
    shuffled on their day.
    """
    orders = fact.select("order_id", "date_id").distinct()
    per_day = orders.groupBy("date_id").agg(F.count(F.lit(1)).alias("n"))
    q = daily_quota(per_day, lookback_pool(marketing))
    q = q.select("date_id", "n", "t6", "cuts", "quota")
    o = orders.join(scratch.keep_small(q) if scratch else q, "date_id")
    full = o.where((F.col("quota") == F.col("n")) | (F.col("quota") == 0)).withColumn(
        "rank", F.lit(1).cast("long"))
    partial = rank_in_group(o.where((F.col("quota") > 0) & (F.col("quota") < F.col("n"))),
                            ["date_id"], "order_id")
    ranked = full.unionByName(partial)
    bits = keyed_bits(F.lit(seed), F.lit("attribution"), F.col("order_id"))
    r = F.when(F.col("t6") > 0, bits % F.col("t6"))
    pick = F.filter("cuts", lambda c: c["hi"] > r)[0]["channel"]
    paid = (F.col("quota") > 0) & (F.col("rank") <= F.col("quota"))
    return ranked.select(
        "order_id", "date_id",
        F.when(paid, pick).otherwise(F.lit(ORGANIC)).alias("marketing_channel"),
    )


def attribution_summary(attributed: DataFrame, marketing: DataFrame) -> DataFrame:
    """Totals: modelled clicks, orders, orders given a channel and orders left organic."""
    clicks = marketing.agg(F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("total_clicks"))
    counts = attributed.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("marketing_channel") != ORGANIC).alias("paid_orders"),
        F.count_if(F.col("marketing_channel") == ORGANIC).alias("organic_orders"),
    )
    return clicks.crossJoin(counts)


#: Click positions of one day and channel that are made together.
CLICK_BLOCK = 65536


def attribute_capacity(orders: DataFrame, pool: DataFrame, org_base: Column | float,
                       base_burn: Column | float, ad_eff: Column | float, seed: Column | int,
                       keys: list[str] | None = None) -> DataFrame:
    """Attribute orders against a depleting daily click pool, with an organic share and bounces.

    Each order (in order_id order within its day) is organic with probability
    ``org_base``. Otherwise it uses one of the day's remaining clicks, chosen with
    probability proportional to remaining counts, and converts with probability
    1 − burn, burn = min(0.9, base_burn + (1 − ad_eff) / 2); a bounce or an empty pool
    gives Direct/Organic at cost 0.

    Drawing clicks by remaining count is dealing from a shuffled deck, so the k-th
    non-organic order of a day takes the k-th click of a random shuffle. A channel with
    c clicks needs only its first min(c, k_max) positions; they are the order statistics
    of c exponential keys, built as running sums of -ln(1 - u_j) / (c - j + 1). Work grows
    with orders × channels, never with clicks. ``keys`` carry a profile through.
    """
    keys = list(keys or [])
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    o = orders.withColumns({"_org_base": lit(org_base), "_seed": lit(seed),
                            "_burn": F.least(F.lit(0.9), lit(base_burn) + (F.lit(1.0) - lit(ad_eff)) / 2)})
    o = o.withColumn("_organic", keyed_uniform("_seed", F.lit("organic"), "order_id") < F.col("_org_base"))
    eligible = o.where(~F.col("_organic"))
    ranked = rank_in_group(eligible, [*keys, "date_id"], "order_id", out="_k")
    k_max = eligible.groupBy(*keys, "date_id").agg(F.count("*").alias("_kmax"))
    seeds = o.select(*keys, "_seed").distinct() if keys else None
    p = pool.join(k_max, [*keys, "date_id"])
    if keys:
        p = p.join(seeds, keys)
    else:
        p = p.withColumn("_seed", lit(seed))
    # The table of days is small; dealing out blocks of positions first lets many tasks make them.
    most = F.least(F.col("clicks"), F.col("_kmax"))
    blocks = p.where(most > 0).withColumn("_most", most).withColumn(
        "_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_most"), F.lit(CLICK_BLOCK).cast("long"))))
    # A given number of partitions stays as it is, where adaptive execution would join them again.
    tasks = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(tasks, *keys, "date_id", "channel", "_from")
    tokens = blocks.select(
        *keys, "date_id", "channel", "clicks", "unit_cost", "_seed",
        F.explode(F.sequence(F.col("_from"), F.least("_most", F.col("_from") + CLICK_BLOCK - 1))).alias("_j"),
    )
    u = keyed_uniform("_seed", F.lit("click"), "date_id", "channel", "_j")
    gap = -F.log1p(-u) / (F.col("clicks") - F.col("_j") + 1).cast("double")
    tokens = running_sum_in_blocks(tokens.withColumn("_gap", gap), "_gap", [*keys, "date_id", "channel"], "_j",
                                   "_t").drop("_gap")
    # Rank the day's tokens by time; a log-scale bucket of the time keeps a very large day
    # spread over many tasks (the bucket never decreases as the time grows).
    t_bucket = F.when(F.col("_t") > 0, F.floor(F.log2("_t") * 16)).otherwise(F.lit(-(2 ** 40))).cast("long")
    dealt = rank_in_group(tokens, [*keys, "date_id"], ["_t", "channel", "_j"], out="_k", bucket=t_bucket).select(
        *keys, "date_id", "_k", F.col("channel").alias("_channel"), F.col("unit_cost").alias("_unit_cost"))
    # Spark sizes the clicks by the few days and channels they are made from and would broadcast
    # them all to every executor; a merge join keeps them dealt out by day and position.
    served = ranked.join(dealt.hint("merge"), [*keys, "date_id", "_k"], "left")
    converts = keyed_uniform("_seed", F.lit("bounce"), "order_id") >= F.col("_burn")
    paid = F.col("_channel").isNotNull() & converts
    eligible_out = served.select(
        *keys, "order_id", "date_id",
        F.when(paid, F.col("_channel")).otherwise(F.lit(ORGANIC)).alias("marketing_channel"),
        F.when(paid, F.col("_unit_cost")).otherwise(F.lit(0.0)).alias("acquisition_cost"),
        F.col("_channel").isNotNull().alias("used_click"),
    )
    organic_out = o.where(F.col("_organic")).select(
        *keys, "order_id", "date_id", F.lit(ORGANIC).alias("marketing_channel"),
        F.lit(0.0).alias("acquisition_cost"), F.lit(False).alias("used_click"),
    )
    return eligible_out.unionByName(organic_out)


# Positions per block when a channel-day's running sum of click gaps is split across tasks.
GAP_BLOCK = 4096


def running_sum_in_blocks(df: DataFrame, value: str, group: list[str], pos: str, out: str,
                          block: int = GAP_BLOCK) -> DataFrame:
    """Add ``out`` = Σ ``value`` over rows of ``group`` with ``pos`` ≤ this row's, ``pos`` = 1, 2, 3 ….

    A group (one channel on a peak day, say) can hold a large share of all rows, so it is
    cut into blocks of ``block`` consecutive positions: each block gets its running sum from
    its own window, and the block totals get their offsets from a window over one row per
    block. Both sums run in position order, so the result does not depend on partitioning.
    """
    blk = "_sum_block"
    with_b = df.withColumn(blk, F.floor((F.col(pos) - 1) / F.lit(block)).cast("long"))
    w_in = Window.partitionBy(*group, blk).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    local = with_b.withColumn("_local", F.sum(value).over(w_in))
    totals = local.groupBy(*group, blk).agg(F.max_by("_local", pos).alias("_block_total"))
    w_off = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, blk, F.sum("_block_total").over(w_off).alias("_offset"))
    j = local.join(offsets, [*group, blk])
    total = F.when(F.col("_offset").isNull(), F.col("_local")).otherwise(F.col("_offset") + F.col("_local"))
    return j.withColumn(out, total).drop(blk, "_local", "_offset")
