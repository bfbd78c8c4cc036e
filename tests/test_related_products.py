"""Related products over small made-up orders, against counts of all pairs."""

import random
from collections import defaultdict

from ledgerline.operators.related import related_products

SCHEMA = "customer_id string, product_id string"


def expected(orders, shared, k):
    buyers = defaultdict(set)
    for customer, product in orders:
        if customer is not None and product is not None and customer not in shared:
            buyers[product].add(customer)
    found = set()
    for product, own in buyers.items():
        common = [(-len(own & others), other) for other, others in buyers.items()
                  if other != product and own & others]
        found |= {(product, rank, other, -count, len(own), -count / len(own))
                  for rank, (count, other) in enumerate(sorted(common)[:k], 1)}
    return found


def test_related_products_match_all_pairs(spark):
    rng = random.Random(11)
    orders = [(f"c{rng.randint(0, 40)}", f"p{int(rng.triangular(0, 30, 0))}") for _ in range(300)]
    orders += [("guest", f"p{i}") for i in range(31)]
    orders += [(None, "p1"), ("c1", None), ("alone", "only"), ("c1", "P1"), ("c1", "p1 "), ("c1", "é")]
    table = spark.createDataFrame(orders, SCHEMA)
    for shared, k in ((["guest"], 10), ([], 3)):
        got = [tuple(r) for r in related_products(table, shared, k).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(orders, shared, k)


def test_no_orders_give_no_products(spark):
    assert related_products(spark.createDataFrame([], SCHEMA)).count() == 0
