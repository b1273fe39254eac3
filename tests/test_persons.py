"""Customers who are one person, and orders without their names. All people are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from storeledger.plans.persons import anonymise_orders, merge_duplicate_customers
from storeledger.schema import CUSTOMERS, PURCHASES


def one_slip_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_persons_match_a_comparison_of_all_pairs(spark, tmp_path):
    rng = random.Random(3)
    # Few letters, so that many names are one or two characters apart.
    rows = [(i, "".join(rng.choices("aBß", k=rng.randint(0, 3))) + " " * rng.randint(0, 1), "".join(rng.choices("abS'", k=rng.randint(0, 4))),
             rng.choice("FM"), rng.randint(1, 6)) for i in range(1, 301)]
    orders = [(i, 1, rng.choice([None, 999, rng.randint(1, 300), 7])) for i in range(500)]
    got = merge_duplicate_customers(spark, spark.createDataFrame(rows, CUSTOMERS), spark.createDataFrame(orders, PURCHASES), str(tmp_path / "merged")).collect()

    person = {r[0]: r[0] for r in rows}
    names = {i: f"{first.strip(' ')} {last.strip(' ')}".upper() for i, first, last, _, _ in rows}
    for a in rows:
        for b in rows[:a[0] - 1]:
            if a[3:] == b[3:] and one_slip_apart(names[a[0]], names[b[0]]):
                old, new = sorted((person[a[0]], person[b[0]]), reverse=True)
                person = {i: new if p == old else p for i, p in person.items()}
    placed = Counter(person[o[2]] for o in orders if o[2] in person)
    assert {tuple(r) for r in got} == {(i, p, placed[p]) for i, p in person.items()} and len(got) == 300
    assert 20 < len(set(person.values())) < 280
    kept = spark.read.parquet(str(tmp_path / "merged" / "customers"))
    assert {r.customerid for r in kept.collect()} == set(person.values())
    moved = spark.read.parquet(str(tmp_path / "merged" / "orders"))
    assert sorted(map(tuple, moved.collect())) == [(i, 1, person.get(c, c)) for i, _, c in orders]


def test_shared_orders_hide_each_buyer_among_k(spark, tmp_path):
    rng = random.Random(4)
    customers = [(i, "A", "B", rng.choice(["F", "f", "M", "M", "M"]), rng.choice([-3, 20, 21, 30, 31, 44, 45, 90])) for i in range(1, 61)] + [
        (i, "A", "B", "X", 40) for i in (61, 62)]
    orders = [(i, rng.choice([None, 1, 2]), rng.choice([None, 999, *range(1, 63)])) for i in range(400)]
    rows = anonymise_orders(spark, spark.createDataFrame(orders, PURCHASES), spark.createDataFrame(customers, CUSTOMERS), str(tmp_path / "shared"), k=5).collect()
    assert [(r.orderid, r.store) for r in sorted(rows)] == [o[:2] for o in orders]

    buyers = {c[0]: (c[3].upper(), c[4]) for c in customers if c[0] in {o[2] for o in orders}}
    groups = defaultdict(list)
    for gender in "FMX":
        open_group = []
        for age in sorted({a for g, a in buyers.values() if g == gender}):
            open_group.append(age)
            if sum(g == gender and a in open_group for g, a in buyers.values()) >= 5:
                groups[gender].append(open_group)
                open_group = []
        if groups[gender]:
            groups[gender][-1] += open_group
    persons = defaultdict(set)
    for r in rows:
        customer = orders[r.orderid][2]
        gender, age = buyers.get(customer, (None, None))
        group = next((g for g in groups[gender] if age in g), None)
        assert (r.gender, r.age_from, r.age_to) == ((gender, group[0], group[-1]) if group else (None, None, None))
        assert (r.person is None) == (group is None)
        if group:
            persons[customer].add(r.person)
    assert all(len(p) == 1 for p in persons.values()) and len(set.union(*persons.values())) == len(persons)
    assert [min(persons[c]) for c in sorted(persons)] != sorted(min(p) for p in persons.values())


def test_no_customers(spark, tmp_path):
    nobody, orders = spark.createDataFrame([], CUSTOMERS), spark.createDataFrame([(1, 1, 1)], PURCHASES)
    assert merge_duplicate_customers(spark, nobody, orders, str(tmp_path / "merged")).count() == 0
    assert [tuple(r) for r in anonymise_orders(spark, orders, nobody, str(tmp_path / "shared")).collect()] == [(1, 1, None, None, None, None)]
