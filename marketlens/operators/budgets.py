"""How to split an advertising budget over channels whose clicks saturate.

With i = spend / cpm × 1000 impressions a channel yields i × ctr / (1 + (i / cap)^1.5) clicks. Up
to its peak, where (i / cap)^1.5 = 2, each further unit of money buys fewer clicks than the last.
So the best split is where all channels buy equally many clicks with their last unit. For a given
number of these the spend of each channel follows from a quadratic equation in (i / cap)^1.5, and
halving an interval finds the number at which the spend adds up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Halvings of the interval; its width is then beyond what a double holds.
STEPS = 60


def daily_clicks(spend: Column) -> Column:
    """Clicks a day of a constant daily ``spend``, from the columns cpm, base_ctr and saturation_cap."""
    shown = spend / F.col("cpm") * 1000
    full = F.when(F.col("saturation_cap") > 0, F.pow(shown / F.col("saturation_cap"), F.lit(1.5))).otherwise(0.0)
    return shown * F.col("base_ctr") / (1 + full)


def _wanted(channel: Column, margin: Column) -> Column:
    """Spend at which a saturating channel's last unit of money buys ``margin`` clicks; others want none."""
    t = F.try_divide(margin, channel["gain"])
    full = 2 * (1 - t) / (2 * t + 0.5 + F.sqrt(6 * t + 0.25))
    return F.when((channel["room"] > 0) & (channel["gain"] > margin), F.pow(full, F.lit(2 / 3)) * channel["room"]).otherwise(0.0)


def best_split(spend: DataFrame, channels: DataFrame, group: str) -> DataFrame:
    """Add ``clicks``, ``best_spend`` and ``best_clicks`` to the daily ``spend`` per ``group`` and channel.

    ``best_spend`` splits at most the group's total so that the clicks add up to the most; money
    that could only lower them stays unspent. A channel without a positive saturation_cap never
    saturates: the one that gains most takes what the others don't use as well. Channels without a
    positive cpm are left out. A group's work depends on its number of channels alone.
    """
    priced = channels.where("cpm > 0").select("channel", "cpm", F.coalesce("base_ctr", F.lit(0.0)).alias("base_ctr"), "saturation_cap")
    rows = spend.join(F.broadcast(priced), "channel").withColumn("spend", F.col("spend").cast("double"))
    room = F.when(F.col("saturation_cap") > 0, F.col("saturation_cap") * F.col("cpm") / 1000).otherwise(0.0)
    rows = rows.withColumns({"gain": F.col("base_ctr") / F.col("cpm") * 1000, "room": room})
    groups = rows.groupBy(group).agg(
        F.sum("spend").alias("budget"), F.max("gain").alias("high"),
        F.coalesce(F.max(F.when(F.col("room") == 0, F.col("gain"))), F.lit(0.0)).alias("low"),
        F.max_by("channel", F.when((F.col("room") == 0) & (F.col("gain") > 0), F.struct("gain", "channel"))).alias("endless"),
        F.collect_list(F.struct("gain", "room")).alias("all"))

    def total(margin: Column) -> Column:
        return F.aggregate("all", F.lit(0.0), lambda s, c: s + _wanted(c, margin))

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        over = total(middle) > F.col("budget")
        return F.struct(F.when(over, middle).otherwise(ends["low"]).alias("low"), F.when(over, ends["high"]).otherwise(middle).alias("high"))

    ends = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.struct("low", "high"), halve)
    groups = groups.withColumn("margin", F.when(total(F.col("low")) <= F.col("budget"), F.col("low")).otherwise(ends["high"]))
    groups = groups.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - total(F.col("margin"))))
    rows = rows.join(groups.select(group, "margin", "rest", "endless"), group)
    own = _wanted(F.struct("gain", "room"), F.col("margin"))
    rows = rows.withColumn("best_spend", own + F.when(F.col("channel") == F.col("endless"), F.col("rest")).otherwise(0.0))
    return rows.select(group, "channel", "spend", daily_clicks(F.col("spend")).alias("clicks"), "best_spend",
                       daily_clicks(F.col("best_spend")).alias("best_clicks"))
