"""Product triples, the raw-table audit and the weekly bulletin on hand-made rows, with answers
worked out by hand."""

import datetime as dt

from casebook.plans import audit as A, baskets as B, epidemic_weeks as E

D = dt.date


def test_triples_count_each_basket_once(spark):
    tree = spark.createDataFrame([(1, None, "Men", "Category"), (2, 1, "Socks", "Segment")]
                                 + [(3 + i, 2, c, "Style") for i, c in enumerate("ABCD")],
                                 "id int, parent_id int, level_text string, level_name string")
    prices = spark.createDataFrame([(3 + i, c, 5) for i, c in enumerate("abcd")], "id int, product_id string, price int")
    lines = [("x", p, 1) for p in "cabab"] + [("y", p, 2) for p in "abc"] + [("z", p, 1) for p in "abcd"]
    lines += [("w", "a", 1), ("w", "b", 1), ("w", "c", 0), ("w", "c", None), ("w", "unknown", 1), ("v", "unknown", 1)]
    got = B.product_triples(spark.createDataFrame(lines, "txn_id string, prod_id string, qty int"), prices, tree)
    rows = {r["product_id_1"] + r["product_id_2"] + r["product_id_3"]: (r["baskets"], r["basket_pct"], r["ranking"]) for r in got.collect()}
    assert rows == {"abc": (3, 60.0, 1), "abd": (1, 20.0, 2), "acd": (1, 20.0, 2), "bcd": (1, 20.0, 2)}
    assert {r["product_name_3"] for r in got.collect()} == {"C Socks - Men", "D Socks - Men"}


def test_audit_has_a_row_for_every_table(spark):
    nodes = spark.createDataFrame([(1, "n"), (2, None), (2, None), (3, None)], "id int, name string")
    facts = spark.createDataFrame([(1, 1, 9), (2, 1, 9), (3, None, 9), (4, 7, None), (5, 7, None)], "no int, node int, x int")
    checks = {"facts": A.Check(("no",), ("node",), "nodes", ("id",)), "nodes": A.Check(), "empty": A.Check((), ("id",), "nodes", ("id",))}
    got = A.audit({"nodes": nodes, "facts": facts, "empty": nodes.limit(0)}, checks)
    assert sorted(map(tuple, got.collect())) == [("empty", 0, 0, 0, 0), ("facts", 5, 2, 3, 2), ("nodes", 4, 1, 3, 0)]


def test_bulletin_compares_with_exactly_the_week_before(spark):
    def report(day, cases, deaths="0", people=1000, place="Here"):
        return ("H", None, place, day, people, None, cases, None, deaths)

    monday = D(2021, 3, 1)
    week = dt.timedelta(7)
    cases = spark.createDataFrame([
        report(monday, "10"), report(monday, "12"), report(monday + dt.timedelta(6), "-2", None),  # sent twice; corrected
        report(monday + week, "15", "1", 2000),
        report(monday + 3 * week, "5"),  # a week is missing before it
        report(monday + 4 * week, ""), report(monday + 5 * week, "5", people=0)],
        "iso_code string, continent string, location string, date date, population long, total_cases string, new_cases string,"
        " total_deaths string, new_deaths string")
    shots = spark.createDataFrame([("H", None, "Here", monday + dt.timedelta(3), 7.0, None), ("H", None, "Here", monday + dt.timedelta(3), 7.0, None),
                                   ("H", None, "Here", monday + dt.timedelta(4), 1.0, None), ("H", None, "There", monday, 1.0, None)],
                                  "iso_code string, continent string, location string, date date, new_vaccinations double, people_fully_vaccinated double")
    got = sorted(map(tuple, E.weekly_bulletin(cases, shots).collect()), key=lambda r: r[1])
    assert got == [
        ("Here", monday, 10.0, 0.0, 8.0, 1000.0, None), ("Here", monday + week, 15.0, 1.0, None, 750.0, 50.0),
        ("Here", monday + 3 * week, 5.0, 0.0, None, 500.0, None), ("Here", monday + 4 * week, None, 0.0, None, None, None),
        ("Here", monday + 5 * week, 5.0, 0.0, None, None, None)]
