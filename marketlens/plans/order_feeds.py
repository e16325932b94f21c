"""Keep the order fact current from feeds of new and changed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exprs import parse_ts
from marketlens.operators import warehouse as W
from marketlens.sources.store import Store
from marketlens.streaming.jobs import MonthlyTable

#: Columns that later jobs fill in, not the feeds.
LATER = ("marketing_channel", "acquisition_cost", "net_profit")


class OrderFeeds:
    """The order fact, kept per purchase month, and the list of feeds that it holds.

    Feeds have increasing numbers. Every line carries the number of the feed that brought its
    order's state, and an order's newest state replaces all of its lines. So it does no harm to
    apply a feed twice, or after newer ones. A feed rewrites only the purchase months of its
    orders, in one write that readers see whole or not at all, and is listed afterwards. If the
    job stops in between, the next run applies the feed again.
    """

    def __init__(self, store: Store):
        self.store = store
        self.table = MonthlyTable(store, "dwh", "fact_orders_by_month")

    def applied(self) -> list[int]:
        """Numbers of the feeds that were applied, in ascending order."""
        feeds = self.store.read_parts("dwh", "applied_order_feeds", "feed long, orders long")
        return sorted(r["feed"] for r in feeds.select("feed").collect())

    def apply(self, feed: int, orders: DataFrame, items: DataFrame) -> None:
        """Take in one feed: whole orders in the columns of ``shop_orders`` with all their ``order_items`` lines."""
        lines = W.fact_orders(orders, items).drop(*LATER)
        # An order without lines leaves a row that removes its earlier ones; readers don't see it.
        bare = orders.join(items, "order_id", "left_anti").select("order_id", parse_ts("order_purchase_timestamp").alias("order_purchase_timestamp"))
        fresh = lines.unionByName(bare, allowMissingColumns=True).withColumn("feed", F.lit(feed).cast("long"))
        day = F.coalesce(F.to_date("order_purchase_timestamp"), F.lit("1970-01-01").cast("date"))
        fresh = fresh.withColumn("purchase_day", day)
        months = [r[0] for r in orders.select(parse_ts("order_purchase_timestamp").alias("order_purchase_timestamp"))
                  .select(F.date_format(day, "yyyyMM").cast("int")).distinct().collect()]
        held = self.table.read(months)
        if held is not None:
            newest = F.max("feed").over(Window.partitionBy("order_id"))
            both = held.where(F.col("feed") != feed).unionByName(fresh)  # a feed applied again replaces its own lines
            fresh = both.withColumn("_newest", newest).where("feed = _newest").drop("_newest")
        if months:
            self.table.write(fresh, "purchase_day", ["date_id"])
        self.store.write_part(orders.agg(F.lit(feed).cast("long").alias("feed"), F.count("*").alias("orders")),
                              "dwh", "applied_order_feeds", str(feed))

    def lines(self) -> DataFrame | None:
        """The order fact as of the newest feeds, or None before the first."""
        held = self.table.read()
        return None if held is None else held.where("order_item_id is not null").drop("feed", "purchase_day")


def load_order_feeds(store: Store, orders: DataFrame, items: DataFrame) -> DataFrame | None:
    """Apply all feeds that weren't yet, one by one in the order of their numbers, and return the order fact.

    Both tables have a column ``feed``, by which they should be partitioned on disk.
    """
    feeds = OrderFeeds(store)
    known = set(feeds.applied())
    for (feed,) in orders.select("feed").distinct().orderBy("feed").collect():
        if feed not in known:
            feeds.apply(feed, *[t.where(F.col("feed") == feed).drop("feed") for t in (orders, items)])
    return feeds.lines()
