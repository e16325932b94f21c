"""Marketing response: platform spend to impressions, carry-over, saturation and clicks.

The daily series is dense (every day × every channel) and built from a calendar grid
left-joined to the aggregated reports, so the grid size depends on the date range and
the channel table, never on report volume. The carry-over recurrence is folded per
channel inside the JVM with ``aggregate`` over the channel's sorted day array; a
channel's series has one element per day, so no task holds more than the calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exprs import date_id, date_of_id, round_half_even

PIPELINE_START = _dt.date(2016, 9, 1)
PIPELINE_END = _dt.date(2018, 10, 31)
SCENARIO_START = _dt.date(2017, 1, 1)
SCENARIO_END = _dt.date(2018, 8, 31)

# Seasonality presets: (month, first day, last day, factor) date rules, first match wins,
# then a factor per ISO weekday (0 = Monday ... 6 = Sunday).
SEASONALITY = {
    "retail": {
        "dates": [(11, 20, 28, 3.5), (12, 1, 15, 1.8), (1, 1, 31, 0.8), (2, 5, 12, 1.3),
                  (5, 1, 10, 1.4)],
        "weekdays": {5: 0.9, 6: 0.9},
    },
    "peak": {
        "dates": [(11, 20, 26, 4.0), (12, 1, 20, 1.8)],
        "weekdays": {0: 1.1, 5: 0.8},
    },
}


def seasonality_factor(date_col: str | Column, preset: str = "retail") -> Column:
    """First matching date rule (else 1.0) times the weekday factor (else 1.0)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    rules = SEASONALITY[preset]
    m, dom, wd = F.month(d), F.dayofmonth(d), F.weekday(d)
    date_factor = None
    for month, lo, hi, f in rules["dates"]:
        cond = (m == month) & dom.between(lo, hi)
        date_factor = F.when(cond, F.lit(f)) if date_factor is None else date_factor.when(cond, F.lit(f))
    date_factor = date_factor.otherwise(F.lit(1.0))
    week_factor = None
    for day, f in rules["weekdays"].items():
        cond = wd == day
        week_factor = F.when(cond, F.lit(f)) if week_factor is None else week_factor.when(cond, F.lit(f))
    week_factor = week_factor.otherwise(F.lit(1.0)) if week_factor is not None else F.lit(1.0)
    return date_factor * week_factor


def calendar_days(spark: SparkSession, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per day, inclusive, as (date, date_id)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    ).select("date", date_id("date").alias("date_id"))


def phase_budget(spark: SparkSession, channels: DataFrame, spend_mult: float = 1.0,
                 preset: str = "retail", start: _dt.date = PIPELINE_START,
                 end: _dt.date = PIPELINE_END) -> DataFrame:
    """Stand-in daily spend: max(0, daily_budget × spend_mult × seasonality) per day and channel."""
    days = calendar_days(spark, start, end).withColumn("factor", seasonality_factor("date", preset))
    grid = days.crossJoin(F.broadcast(channels.select("channel", "daily_budget")))
    return grid.select(
        "date_id", "channel",
        F.greatest(F.lit(0.0), F.col("daily_budget") * F.lit(float(spend_mult)) * F.col("factor")).alias("spend"),
    )


def latest_loads(ad_spend: DataFrame) -> DataFrame:
    """One line per (spend_date, campaign_id): the one with the latest ``loaded_at``.

    Exact re-exports share the key and load time, so they collapse to one line. The
    aggregation is a partial (map-side) ``max_by`` before the shuffle.
    """
    return (
        ad_spend.groupBy("spend_date", "campaign_id")
        .agg(F.max_by(F.struct("channel", "spend", "impressions", "loaded_at"), "loaded_at").alias("l"))
        .select("spend_date", "campaign_id", "l.channel", "l.spend", "l.impressions", "l.loaded_at")
    )


def daily_channel_spend(ad_spend: DataFrame) -> DataFrame:
    """Counted spend and reported impressions per (spend_date, channel)."""
    return latest_loads(ad_spend).groupBy("spend_date", "channel").agg(
        F.sum("spend").alias("spend"),
        F.sum(F.coalesce("impressions", F.lit(0))).alias("reported_impressions"),
        F.count(F.lit(1)).alias("campaigns"),
    )


def adstock(df: DataFrame, keys: list[str], order: str, value: str, alpha: str | Column,
            out: str = "ad_stock") -> DataFrame:
    """Per series: y0 = x0, yt = a·xt + (1 − a)·y(t−1), stepping by row in ``order``.

    ``alpha`` is a column constant within each series. The series is collected sorted
    and folded with ``aggregate``, then exploded back, all inside the JVM. Rows must be
    dense in ``order`` for the recurrence to step by day.
    """
    a = F.col(alpha) if isinstance(alpha, str) else alpha
    g = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).cast("double").alias("x")))).alias("s"),
        F.first(a).alias("_a"),
    )
    init = F.struct(F.lit(None).cast("double").alias("y"), F.array().cast("array<double>").alias("ys"))

    def step(acc, e):
        y = F.when(acc["y"].isNull(), e["x"]).otherwise(F.col("_a") * e["x"] + (F.lit(1.0) - F.col("_a")) * acc["y"])
        return F.struct(y.alias("y"), F.concat(acc["ys"], F.array(y)).alias("ys"))

    folded = g.select(*keys, "s", F.aggregate("s", init, step)["ys"].alias("ys"))
    exploded = folded.select(*keys, F.explode(F.arrays_zip(F.col("s"), F.col("ys"))).alias("z"))
    return exploded.select(*keys, F.col("z.s.o").alias(order), F.col("z.ys").alias(out))


def raw_impressions(spark: SparkSession, ad_spend: DataFrame, channels: DataFrame,
                    start: _dt.date = PIPELINE_START, end: _dt.date = PIPELINE_END) -> DataFrame:
    """Dense (date_id, channel) grid with counted spend and raw impressions x.

    x = spend / cpm × 1000 for paid channels (cpm > 0), else the reported impressions.
    Channels outside ``channels`` and days outside the range are ignored.
    """
    days = calendar_days(spark, start, end)
    ch = channels.select("channel", "cpm", "base_ctr", "saturation_cap", "decay")
    grid = days.crossJoin(F.broadcast(ch))
    spend = daily_channel_spend(ad_spend).where(F.col("spend_date").between(F.lit(start), F.lit(end)))
    j = grid.join(spend, (grid["date"] == spend["spend_date"]) & (grid["channel"] == spend["channel"]), "left")
    spend_amt = F.coalesce(spend["spend"], F.lit(0).cast("decimal(18,2)"))
    x = F.when(
        grid["cpm"] > 0, spend_amt.cast("double") / grid["cpm"] * F.lit(1000.0)
    ).otherwise(F.coalesce(spend["reported_impressions"], F.lit(0)).cast("double"))
    return j.select(
        grid["date_id"], grid["channel"], spend_amt.alias("spend"), x.alias("x"),
        grid["base_ctr"], grid["saturation_cap"],
        F.greatest(F.lit(0.001), F.lit(1.0) - grid["decay"]).alias("alpha"),
    )


def saturation(ad_stock: Column, cap: Column, base_ctr: Column) -> Column:
    """effective_ctr = base_ctr / (1 + (ad_stock / cap)^1.5), or base_ctr if cap <= 0.

    The power is written r·sqrt(r), which is exact to the last bit in every engine.
    """
    r = F.try_divide(ad_stock, cap)
    eff = F.when(cap > 0, F.lit(1.0) / (F.lit(1.0) + r * F.sqrt(r))).otherwise(F.lit(1.0))
    return base_ctr * eff


def marketing_daily(spark: SparkSession, ad_spend: DataFrame, channels: DataFrame,
                    start: _dt.date = PIPELINE_START, end: _dt.date = PIPELINE_END,
                    rounded: bool = True) -> DataFrame:
    """The dense daily channel marketing fact.

    Columns: date_id, channel, spend decimal(18,2), impressions, clicks, effective_ctr,
    ad_stock. Clicks come from unrounded carry-over and CTR; the published CTR is
    rounded to 4 places and carry-over to 0, half to even.
    """
    x = raw_impressions(spark, ad_spend, channels, start, end)
    stock = adstock(x.select("date_id", "channel", "x", "alpha"), ["channel"], "date_id", "x", "alpha")
    j = x.join(stock, ["channel", "date_id"])
    ctr = saturation(F.col("ad_stock"), F.col("saturation_cap"), F.col("base_ctr"))
    j = j.withColumn("_ctr", ctr)
    out = j.select(
        "date_id", "channel",
        F.col("spend").cast("decimal(18,2)").alias("spend"),
        F.col("x").cast("long").alias("impressions"),
        (F.col("ad_stock") * F.col("_ctr")).cast("long").alias("clicks"),
        (round_half_even("_ctr", 4) if rounded else F.col("_ctr")).alias("effective_ctr"),
        (F.rint("ad_stock") if rounded else F.col("ad_stock")).alias("ad_stock"),
    )
    return out


def adstock_carryover(spark: SparkSession, ad_spend: DataFrame, channels: DataFrame,
                      start: _dt.date = PIPELINE_START, end: _dt.date = PIPELINE_END) -> DataFrame:
    """Unrounded carry-over level of raw impressions per day and channel."""
    x = raw_impressions(spark, ad_spend, channels, start, end)
    return adstock(x.select("date_id", "channel", "x", "alpha"), ["channel"], "date_id", "x", "alpha") \
        .select("date_id", "channel", "ad_stock")


def clicks_from_spend(spend: DataFrame, channels: DataFrame, ad_eff: float | Column = 1.0) -> DataFrame:
    """Clicks bought per row of a (date_id, channel, spend) table at cost-per-click pricing.

    unit_cost = cpc / ad_eff; clicks = trunc(spend / unit_cost). Channels without a cpc
    are left out. ``ad_eff`` may be a column (one value per profile row).
    """
    eff = ad_eff if isinstance(ad_eff, Column) else F.lit(float(ad_eff))
    ch = channels.where(F.col("cpc").isNotNull()).select("channel", "cpc")
    j = spend.join(F.broadcast(ch), "channel")
    unit = F.col("cpc") / eff
    return j.withColumns({
        "unit_cost": unit,
        "clicks": (F.col("spend").cast("double") / unit).cast("long"),
    }).drop("cpc")


def cpc_clicks(ad_spend: DataFrame, channels: DataFrame, ad_eff: float | Column = 1.0) -> DataFrame:
    """Clicks bought per day and channel from the counted platform spend."""
    spend = daily_channel_spend(ad_spend).select(
        date_id("spend_date").alias("date_id"), "channel", F.col("spend").cast("decimal(18,2)").alias("spend"))
    return clicks_from_spend(spend, channels, ad_eff).select("date_id", "channel", "spend", "unit_cost", "clicks")


def campaign_clicks(ad_spend: DataFrame, campaigns: DataFrame, profiles: DataFrame,
                    start: _dt.date = SCENARIO_START, end: _dt.date = SCENARIO_END) -> DataFrame:
    """What each campaign spends and buys under each profile, on every day that it ran.

    A campaign ran on the dates of its spend reports, restated or not. It spends
    daily_budget × spend_mult and buys trunc(spend × ad_eff / cpc) clicks at cpc / ad_eff each,
    worked out in decimals, so that a whole number of clicks isn't lost to binary fractions. One
    without a budget or a price per click spends nothing.
    """
    days = ad_spend.where(F.col("spend_date").between(start, end)).select("campaign_id", "spend_date").distinct()
    priced = campaigns.where("cpc > 0 and daily_budget is not null").select("campaign_id", "daily_budget", "cpc")
    budget, price = F.col("daily_budget").cast("decimal(15,6)"), F.col("cpc").cast("decimal(15,6)")
    spend = budget * F.col("spend_mult").cast("decimal(9,6)")
    plans = priced.crossJoin(F.broadcast(profiles.select("profile", "spend_mult", "ad_eff"))).select(
        "profile", "campaign_id", spend.alias("spend"), F.try_divide("cpc", "ad_eff").alias("unit_cost"),
        (spend * F.col("ad_eff").cast("decimal(9,6)")).alias("_worth"), price.alias("_price"))
    plans = plans.withColumn("clicks", F.expr("_worth div _price")).drop("_worth", "_price")
    return days.join(plans, "campaign_id").withColumn("date_id", date_id("spend_date")).drop("spend_date")


# Carry-over of bought clicks: share of a day's clicks landing on day +0, +1, +2, in tenths.
CARRYOVER_TENTHS = (6, 3, 1)


def carryover_pool(cpc: DataFrame, end: _dt.date = SCENARIO_END,
                   tenths: tuple[int, ...] = CARRYOVER_TENTHS, keys: list[str] | None = None) -> DataFrame:
    """Spread each day's clicks over that day and the next ones, then pool per day and channel.

    Parts are trunc(clicks × w / 10) in integer arithmetic; empty parts and parts after
    ``end`` are dropped. ``keys`` are extra grouping columns (for example a profile).
    """
    keys = list(keys or [])
    w = F.array(*[F.lit(int(t)) for t in tenths])
    parts = cpc.select(*keys, "date_id", "channel", "clicks", "unit_cost",
                       F.posexplode(w).alias("lag", "tenths"))
    day = F.date_add(date_of_id("date_id"), F.col("lag"))
    parts = parts.select(
        *keys, date_id(day).alias("date_id"), "channel",
        F.expr("(clicks * tenths) div 10").alias("part"),
        "unit_cost", day.alias("_day"),
    ).where((F.col("part") > 0) & (F.col("_day") <= F.lit(end)))
    g = parts.groupBy(*keys, "date_id", "channel").agg(
        F.sum("part").alias("clicks"),
        F.sum(F.col("part") * F.col("unit_cost")).alias("total_cost"),
    )
    return g.select(*keys, "date_id", "channel", "clicks", "total_cost",
                    (F.col("total_cost") / F.col("clicks")).alias("unit_cost"))
