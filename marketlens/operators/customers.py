"""What is known of people across their orders: successive addresses and buying behaviour.

A marketplace gives every order its own customer id; ``customer_unique_id`` is the person.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import parse_ts
from marketlens.operators.ranking import score, score_cuts
from marketlens.session import ScratchTables

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def versions(df: DataFrame, key: str, order: list[str], values: list[str], alike: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Number the unbroken runs of equal values in each key's history and give each its period.

    Rows of a ``key`` are read in ``order``, whose first column is the time. A run lasts while all
    ``values`` stay equal, nulls included; a return to earlier values starts a new one. Columns
    named in ``alike`` are compared by what its function makes of them. Returns ``key``,
    ``version`` (from 1), ``values`` as they stand in the run's first row, ``valid_from``, ``valid_to`` (the next run's start, null for the last), ``is_current`` and
    ``rows``. One shuffle on ``key`` serves all steps.
    """
    history = Window.partitionBy(key).orderBy(*order)
    rows = df.select(key, *order, *values).withColumn("_before", F.lag(F.struct(*values)).over(history))
    stays = F.col("_before").isNotNull()
    for c in values:
        compared = alike.get(c, lambda v: v)
        stays = stays & compared(F.col(c)).eqNullSafe(compared(F.col(f"_before.{c}")))
    rows = rows.withColumn("_new", F.when(stays, 0).otherwise(1))
    rows = rows.withColumn("version", F.sum("_new").over(history).cast("int"))
    runs = rows.groupBy(key, "version").agg(F.min(F.struct(*order, *values)).alias("_first"), F.count("*").alias("rows"))
    following = F.lead(f"_first.{order[0]}").over(Window.partitionBy(key).orderBy("version"))
    last = F.lead("version").over(Window.partitionBy(key).orderBy("version")).isNull()
    return runs.select(key, "version", *[F.col(f"_first.{c}").alias(c) for c in values], F.col(f"_first.{order[0]}").alias("valid_from"),
                       following.alias("valid_to"), last.alias("is_current"), "rows")


def place_name(name: Column) -> Column:
    """A place name that equals others which differ only in case, accents or surrounding white space."""
    return F.collate(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), "UNICODE_CI_AI")


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's successive addresses, as given with their orders, and how many orders each had."""
    placed = orders.select("customer_id", "order_id", parse_ts("order_purchase_timestamp").alias("purchased"))
    rows = placed.join(customers.select("customer_id", "customer_unique_id", *ADDRESS), "customer_id")
    return versions(rows, "customer_unique_id", ["purchased", "order_id"], list(ADDRESS),
                    {"customer_city": place_name}).withColumnRenamed("rows", "orders")


def buying_behaviour(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: the last purchase date, the number of orders and the value sold, from order lines."""
    orders = lines.groupBy("order_id", "customer_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("day"), F.sum(F.col("price").cast("decimal(18,2)")).alias("value"))
    return (orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy("customer_unique_id")
            .agg(F.max("day").alias("last_day"), F.count_distinct("order_id").alias("orders"),
                 F.sum("value").cast("decimal(18,2)").alias("sold_value")))


def value_segments(lines: DataFrame, customers: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Score every person from 1 to 5 for recency, frequency and value against all others.

    A score counts the people who do strictly worse, so people with equal figures share it.
    """
    people = buying_behaviour(lines, customers)
    people = scratch.keep(people)
    latest = people.agg(F.max("last_day")).first()[0]
    people = people.withColumn("recency_days", F.date_diff(F.lit(latest), "last_day"))
    measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("orders"), "value_score": F.col("sold_value")}
    scored = people
    for name, good in measures.items():
        scored = scored.withColumn(name, score(good, score_cuts(people.select(good.alias("good")), "good", scratch)))
    return scored.select("customer_unique_id", "recency_days", "orders", "sold_value", *measures,
                         F.concat(*measures).alias("segment"))


def _month_number(day_id: str) -> Column:
    """Months since year 0 of an integer yyyyMMdd, so that differences count calendar months."""
    return F.expr(f"{day_id} div 10000 * 12 + {day_id} div 100 % 100 - 1").cast("int")


def channel_lifetime_value(economics: DataFrame, orders: DataFrame, customers: DataFrame, scratch: ScratchTables) -> DataFrame:
    """What the people whom a channel first brought in earn the marketplace, month by month.

    A person belongs for good to the month and channel of the first order. ``contribution`` is
    what is earned before advertising, and ``net_to_date`` the running sum of what is left after
    it. Every month up to the latest sale has a row, also those without orders. Lines are summed
    by order, then by person and month, so a person with very many orders is no burden for one task.
    """
    earned = F.col("commission_revenue") + F.col("logistics_margin") - F.col("ops_cost") - F.col("sla_penalty")
    sums = [F.sum(c).alias(c) for c in ("contribution", "acquisition_cost")]
    sales = economics.withColumn("contribution", earned).groupBy("order_id", "marketing_channel", "date_id").agg(*sums)
    placed = orders.select("order_id", "customer_id", parse_ts("order_purchase_timestamp").alias("t"))
    people = customers.select("customer_id", "customer_unique_id")
    months = (sales.join(placed, "order_id").join(people, "customer_id")
              .groupBy("customer_unique_id", _month_number("date_id").alias("month"))
              .agg(F.min(F.struct("t", "order_id", "marketing_channel", "date_id")).alias("first"), *sums))
    first = F.min("first").over(Window.partitionBy("customer_unique_id"))
    months = months.withColumn("first", first).withColumn("start", _month_number("first.date_id"))
    cohort = ["start", "marketing_channel"]
    cells = scratch.keep(months.groupBy("start", "first.marketing_channel", (F.col("month") - F.col("start")).alias("age"))
                         .agg(F.count("*").alias("active_customers"), *sums))
    latest = cells.agg(F.max(F.col("start") + F.col("age")).alias("latest"))
    ages = cells.where("age = 0").crossJoin(F.broadcast(latest)).select(
        *cohort, F.col("active_customers").alias("customers"), F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("start"))).alias("age"))
    rows = ages.join(cells, [*cohort, "age"], "left").na.fill(0, ["active_customers", "contribution", "acquisition_cost"])
    so_far = Window.partitionBy(*cohort).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(F.expr("start div 12 * 100 + start % 12 + 1").cast("int").alias("cohort_month"), "marketing_channel", "age",
                       "customers", "active_customers", "contribution", "acquisition_cost",
                       F.sum(F.col("contribution") - F.col("acquisition_cost")).over(so_far).alias("net_to_date"))
