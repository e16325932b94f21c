"""Credit for sales to the advertising contacts that came before them.

A sale may follow many contacts and a contact may serve many sales, so joining the two grows
with their product for busy users. Instead, contacts are counted along each user's time line.
The contacts within a period are the running count at its end less that at its start, so every
sale looks up the count at a few points in time. Time lines are summed day by day and the days
joined by their totals, so the time line of one very busy user is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.attribution import ORGANIC

RULES = ("first", "last", "even", "decayed")


def _timeline(contacts: DataFrame, sales: DataFrame, channels: list[str], days: int) -> DataFrame:
    """Rows ordered by ``at`` and ``mark`` for each user: contacts (0), then the points that sales look up (1).

    Contacts of the same moment are one row with a count for each channel and the channel of the
    least ``contact_id``; sales of the same moment are one sale with their number and value.
    """
    number = F.array_position(F.array(*map(F.lit, channels)), F.col("channel"))
    met = contacts.groupBy("user_id", F.col("ts").alias("at")).agg(
        F.min(F.struct("contact_id", number.cast("int").alias("channel")))["channel"].alias("winner"),
        *[F.count_if(F.col("channel") == c).alias(f"n{i}") for i, c in enumerate(channels)])
    sold = sales.groupBy("user_id", F.col("ts").alias("sold_at")).agg(
        F.count("*").alias("sales"), F.sum(F.coalesce("value", F.lit(0.0))).alias("value"))
    marks = sold.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(days))))
    marks = marks.withColumn("at", F.col("sold_at") - F.make_dt_interval(days="lag"))
    rows = met.withColumn("mark", F.lit(0)).unionByName(marks.withColumn("mark", F.lit(1)), allowMissingColumns=True)
    return rows.na.fill(0, [f"n{i}" for i in range(len(channels))]).withColumn("day", F.to_date("at"))


def _looked_up(rows: DataFrame, n: int) -> DataFrame:
    """Add to each mark ``seen`` (contacts so far by channel), ``latest`` and ``next`` (channel of the contact before and after)."""
    counts = [f"n{i}" for i in range(n)]
    in_day = Window.partitionBy("user_id", "day")
    up = in_day.orderBy("at", "mark").rowsBetween(Window.unboundedPreceding, 0)
    down = in_day.orderBy(F.desc("at"), F.desc("mark")).rowsBetween(Window.unboundedPreceding, 0)
    days = rows.groupBy("user_id", "day").agg(
        *[F.sum(c).alias(c) for c in counts], F.max_by("winner", F.when(F.col("mark") == 0, F.col("at"))).alias("latest"),
        F.min_by("winner", F.when(F.col("mark") == 0, F.col("at"))).alias("next"))
    user = Window.partitionBy("user_id")
    before = user.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = user.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in counts],
                       F.last("latest", True).over(before).alias("_latest"), F.last("next", True).over(after).alias("_next"))
    own = rows.withColumns({"latest": F.last("winner", True).over(up), "next": F.last("winner", True).over(down),
                            **{c: F.sum(c).over(up) for c in counts}}).where("mark = 1")
    return own.join(days, ["user_id", "day"]).select(
        "user_id", "sold_at", "lag", "sales", "value", F.array(*[F.col(c) + F.col(f"_{c}") for c in counts]).alias("seen"),
        F.coalesce("latest", "_latest").alias("latest"), F.coalesce("next", "_next").alias("next"))


def credit_sales(contacts: DataFrame, sales: DataFrame, channels: list[str], days: int = 3) -> DataFrame:
    """Credited sales and value of each channel under four rules.

    ``contacts`` has contact_id, user_id, ts and channel, ``sales`` user_id, ts and value (null
    counts as 0); times carry no zone. A contact counts for its user's sales at the same moment
    and up to, but not including, ``days`` × 24 hours later. Each sale's credit of 1 goes to the
    first contact, to the last, to all alike, or to all in proportion to 1 / (whole days before
    the sale + 1). Of contacts at the same moment the least contact_id is first, and last. A sale
    without contacts is credited to Direct/Organic. Every rule and channel has a row.
    """
    n, names = len(channels), [*channels, ORGANIC]
    marks = _looked_up(_timeline(contacts, sales, channels, days), n)

    def at(lag: int, column: str) -> Column:
        return F.max(F.when(F.col("lag") == lag, F.col(column)))

    sold = marks.groupBy("user_id", "sold_at").agg(
        F.first("sales").alias("sales"), F.first("value").alias("value"), at(0, "latest").alias("last"), at(days, "next").alias("first"),
        *[at(lag, "seen").alias(f"seen{lag}") for lag in range(days + 1)])

    def weights(by_day: Callable[[int], float]) -> Column:
        """Per channel, the contacts of each day before the sale times that day's weight."""
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: sum(
            (F.col(f"seen{d}")[i] - F.col(f"seen{d + 1}")[i]) * by_day(d) for d in range(days)))

    sold = sold.select("sales", "value", "first", "last", weights(lambda d: 1.0).alias("even"), weights(lambda d: 1 / (d + 1)).alias("decayed"))
    alone = ~F.exists("even", lambda w: w > 0)
    own = F.array(alone.cast("double"))  # the weight of Direct/Organic, the last channel
    sold = sold.select("sales", "value", *[F.when(alone, n + 1).otherwise(F.col(c)).alias(c) for c in ("first", "last")],
                       *[F.concat(c, own).alias(c) for c in ("even", "decayed")])
    sold = sold.withColumns({f"all_{c}": F.aggregate(c, F.lit(0.0), lambda s, w: s + w) for c in ("even", "decayed")})
    parts = sold.select("sales", "value", "first", "last", "all_even", "all_decayed",
                        F.posexplode(F.arrays_zip(F.col("even"), F.col("decayed"))).alias("i", "w"))
    credit = {c: (F.col(c) == F.col("i") + 1).cast("double") for c in ("first", "last")}
    credit |= {c: F.col(f"w.{c}") / F.col(f"all_{c}") for c in ("even", "decayed")}
    sums = parts.groupBy("i").agg(*[F.sum(credit[r] * F.col(c)).alias(f"{r}_{c}") for r in RULES for c in ("sales", "value")])
    found = sums.select(F.array(*map(F.lit, names))[F.col("i")].alias("channel"), F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_sales").alias("credited_sales"), F.col(f"{r}_value").alias("credited_value"))
        for r in RULES])).alias("r")).select("channel", "r.*")
    every = contacts.sparkSession.createDataFrame([(r, c) for r in RULES for c in names], "rule string, channel string")
    return every.join(found, ["rule", "channel"], "left").na.fill(0.0)
