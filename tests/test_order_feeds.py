"""Feeds of made-up orders, applied once, twice, late and after a stop."""

from __future__ import annotations

import pytest

from marketlens.plans.order_feeds import OrderFeeds, load_order_feeds
from marketlens.sources.store import Store
from marketlens.sources.tables import SCHEMAS

# feed: order, purchase day, status, item prices
FEEDS = {1: [("x", "2020-01-05", "created", [1.0, 2.0]), ("y", "2020-01-09", "created", [3.0])],
         2: [("x", "2020-01-05", "delivered", [1.0, 2.5, 2.5]), ("z", "2020-02-01", "created", [4.0])],
         3: [("w", "2020-03-01", "created", [5.0]), ("z", "2020-02-01", "canceled", [])]}
NEWEST = [("w", "created", 5.0), ("x", "delivered", 1.0), ("x", "delivered", 2.5), ("x", "delivered", 2.5), ("y", "created", 3.0)]


def tables(spark, feed):
    orders = [(o, "c", status, f"{day} 10:00:00", None, None, None, f"{day} 10:00:00") for o, day, status, _ in FEEDS[feed]]
    items = [(o, i, "p", "s", "2020-01-01", price, 0.5) for o, _, _, prices in FEEDS[feed] for i, price in enumerate(prices)]
    return spark.createDataFrame(orders, SCHEMAS["shop_orders"]), spark.createDataFrame(items, SCHEMAS["order_items"])


def lines(df):
    return sorted((r["order_id"], r["order_status"], r["price"]) for r in df.collect())


@pytest.mark.parametrize("sequence", [(1, 2, 3), (1, 1, 2, 2, 3, 3), (3, 1, 2), (2, 3, 1, 2)])
def test_the_newest_state_wins_in_any_sequence(spark, tmp_path, sequence):
    feeds = OrderFeeds(Store(spark, str(tmp_path)))
    for feed in sequence:
        feeds.apply(feed, *tables(spark, feed))
    assert lines(feeds.lines()) == NEWEST
    assert feeds.applied() == [1, 2, 3]


def test_other_months_are_not_written(spark, tmp_path):
    feeds = OrderFeeds(Store(spark, str(tmp_path)))
    feeds.apply(1, *tables(spark, 1))
    january = set(tmp_path.rglob("month=202001"))
    feeds.apply(3, *tables(spark, 3))
    assert set(tmp_path.rglob("month=202001")) == january != set()


def test_a_stop_before_a_feed_is_listed_does_no_harm(spark, tmp_path, monkeypatch):
    both = [tables(spark, f) for f in FEEDS]
    orders, items = (both[0][i].selectExpr("*", "1 as feed").union(both[1][i].selectExpr("*", "2 as feed"))
                     .union(both[2][i].selectExpr("*", "3 as feed")) for i in (0, 1))
    store = Store(spark, str(tmp_path))
    with monkeypatch.context() as m:
        m.setattr(Store, "write_part", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            load_order_feeds(store, orders, items)
    assert OrderFeeds(store).applied() == [] and OrderFeeds(store).lines().count() == 3
    assert lines(load_order_feeds(store, orders, items)) == NEWEST
    assert lines(load_order_feeds(store, orders, items)) == NEWEST
