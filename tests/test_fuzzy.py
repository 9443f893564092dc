"""Keyless pairing: equal rows pair, one-cell changes pair and are reported, the rest stay one-sided."""

from collections import Counter

from tallyspark.operators.fuzzy import _prepared, _without_equal_rows, fuzzy_pairs
from tallyspark.operators.schema import pair_by_name
from tallyspark.options import DEFAULT_OPTIONS

SCHEMA = "id int, name string, amount double, city string"
LEFT = [(1, "Ann", 10.0, "Oslo"), (1, "Ann", 10.0, "Oslo"), (2, "Bob", 20.0, "Rome"),
        (3, "Cid", 30.0, "Lima"), (4, "Dee", 40.0, "Kiev"), (None, None, None, None)]
RIGHT = [(1, "Ann", 10.0, "Oslo"), (1, "ANN", 10.0, "Oslo"), (2, "Bob", 25.0, "Rome"),
         (3, "Cyd", 31.0, "Lima"), (None, None, None, None), (9, "Zed", 90.0, "Nuuk")]


def test_keyless_pairing(spark):
    l, r = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    rows = fuzzy_pairs(l, r, ["id"]).collect()
    got = Counter((x.kind, x.left_id, x.right_id, x.column_name, x.left_value, x.right_value) for x in rows)
    assert got == Counter({
        ("CELL", 2, 2, "amount", "20.00", "25.00"): 1,   # one changed cell: paired and reported
        ("LEFT_ONLY", 3, None, None, None, None): 1,      # two changed cells: no partner
        ("RIGHT_ONLY", None, 3, None, None, None): 1,
        ("LEFT_ONLY", 4, None, None, None, None): 1,
        ("RIGHT_ONLY", None, 9, None, None, None): 1,
    })


def test_rows_with_several_changed_cells_pair(spark):
    columns = "a int, b int, c int, d int, e int, f int, g int"
    left = [tuple(100 * i + c for c in range(7)) for i in range(40)] + [(1, 1, 1, 1, 1, 1, 1)]
    right = []
    for i, row in enumerate(left[:40]):
        changed = {(i + 2 * n) % 7 for n in range(i % 5)}  # none to four of seven cells
        right.append(tuple(-v - 1 if c in changed else v for c, v in enumerate(row)))
    rows = fuzzy_pairs(spark.createDataFrame(left, columns), spark.createDataFrame(right[::-1], columns), ["a", "g"]).collect()
    kinds = Counter(r.kind for r in rows)
    assert kinds == {"CELL": 8 * (1 + 2 + 3), "LEFT_ONLY": 9, "RIGHT_ONLY": 8}
    assert all(int(r.right_value) == -int(r.left_value) - 1 for r in rows if r.kind == "CELL")


def test_equal_rows_pair_first_and_only_the_rest_moves_on(spark):
    schema = "id int, name string, city string, tags array<string>"
    same = [(i, f"n{i}", "Oslo", ["a"]) for i in range(200)]
    left = spark.createDataFrame([*same, (900, "Ann", "Rome", ["x"]), (901, "Bob", "Rome", ["y"])], schema)
    right = spark.createDataFrame([(900, "ANN", "Rome", ["X"]), (902, "Bob", "Rome", ["y"]), *same], schema)
    pairs = pair_by_name(left.schema, right.schema).pairs
    rest = _without_equal_rows(*(_prepared(side, pairs, DEFAULT_OPTIONS) for side in (left, right)), pairs, DEFAULT_OPTIONS)
    # Row 900 has its partner, but letter case counts in lists; 901 and 902 still look for theirs.
    assert sorted((r._l and r._l._row.id, r._r and r._r._row.id) for r in rest.collect() if r._l) == [(900, 900), (901, None)]
    assert rest.count() == 3
    found = fuzzy_pairs(left, right, ["id"]).collect()
    assert sorted((r.left_id, r.right_id, r.column_name) for r in found) == [(900, 900, "tags"), (901, 902, "id")]
