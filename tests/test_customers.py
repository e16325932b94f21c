"""Address history and value scores, worked out by hand. All people and places are made up."""

from __future__ import annotations

import datetime as dt

from marketlens.operators.customers import address_history, value_segments
from marketlens.operators.ranking import score, score_cuts
from marketlens.session import ScratchTables


def test_a_return_to_an_old_address_starts_a_new_row(spark):
    homes = [("a", "100", "São Paulo", "SP"), ("b", "100", " sao paulo ", "SP"), ("c", "200", "Recife", "PE"), ("d", "100", "SAO PAULO", "SP"),
             ("e", None, "Natal", "RN"), ("f", None, "Natal", "RN")]
    customers = spark.createDataFrame([(i, "p" if i < "e" else "q", *rest) for i, *rest in homes],
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                      "customer_city string, customer_state string")
    placed = [("o4", "d", 9), ("o1", "a", 1), ("o3", "c", 5), ("o2", "b", 5), ("o5", "e", 1), ("o6", "f", 2), ("o7", "nobody", 1)]
    orders = spark.createDataFrame([(o, c, f"2020-01-0{d} 10:00:00") for o, c, d in placed],
                                   "order_id string, customer_id string, order_purchase_timestamp string")
    got = address_history(orders, customers).orderBy("customer_unique_id", "version").collect()
    day = [dt.datetime(2020, 1, d, 10) for d in (1, 5, 9)]
    assert [tuple(r) for r in got] == [
        ("p", 1, "100", "São Paulo", "SP", day[0], day[1], False, 2), ("p", 2, "200", "Recife", "PE", day[1], day[2], False, 1),
        ("p", 3, "100", "SAO PAULO", "SP", day[2], None, True, 1), ("q", 1, None, "Natal", "RN", day[0], None, True, 2)]
    late = orders.where("order_id <> 'o3'").union(orders.where("order_id = 'o3'"))  # the same orders in another sequence
    assert sorted(map(str, address_history(late, customers).collect())) == sorted(map(str, got))


def test_equal_values_share_a_score_at_any_partitioning(spark):
    values = [1] * 30 + [2] * 5 + [3] * 40 + list(range(4, 29)) + [None]
    known = [v for v in values if v is not None]
    want = {v: 1 + 5 * sum(w < v for w in known) // len(known) for v in known}
    for parts in (1, 3, 50):
        df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
        cuts = score_cuts(df, "v", ScratchTables(spark))
        assert {r["v"]: r["s"] for r in df.where("v is not null").select("v", score(df["v"], cuts).alias("s")).collect()} == want
    assert score_cuts(df.where("v > 99"), "v", ScratchTables(spark)) == []


def test_segments_count_whole_orders(spark):
    lines = spark.createDataFrame([("o1", "a", "2020-01-01 23:00:00", 10.005), ("o1", "a", "2020-01-01 23:00:00", 1.0),
                                   ("o2", "b", "2020-01-11 01:00:00", 5.0), ("o3", "c", "2020-01-05 00:00:00", 2.0)],
                                  "order_id string, customer_id string, order_purchase_timestamp string, price double")
    customers = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "q")], "customer_id string, customer_unique_id string")
    got = {r[0]: tuple(r)[1:] for r in value_segments(lines, customers, ScratchTables(spark)).collect()}
    assert {k: (r[0], r[1], float(r[2]), r[-1]) for k, r in got.items()} == {"p": (0, 2, 16.01, "333"), "q": (6, 1, 2.0, "111")}
