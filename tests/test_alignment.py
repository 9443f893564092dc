"""Row pairing by key and by position."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyspark import CompareOptions, compare, workspace
from tallyspark.jobs import ledger
from tallyspark.operators.align import align_by_key, presence
from tallyspark.operators.ordinal import global_ordinal

SCHEMA = "k int, j string, v double, s string"
LEFT = [
    (1, "a", 1.0, "x"), (1, "a", 1.0, "x"), (1, "a", 2.0, "y"),   # repeated key, exact repeat
    (2, None, 3.0, None), (None, "b", 4.0, "z"), (None, "b", 4.0, "z"),  # null key parts
    (3, "c", None, "NULL"), (5, "e", 5.0, "q"),
]
RIGHT = [
    (1, "a", 2.0, "Y"), (1, "a", 1.0, "x"),
    (2, None, 3.004, "null"), (None, "b", 4.0, "z"),
    (3, "c", None, None), (4, "d", 0.0, "w"),
]


def brute_force_pairs(left, right, keys_idx, other_idx):
    groups = defaultdict(lambda: ([], []))
    for r in left:
        groups[tuple(r[i] for i in keys_idx)][0].append(r)
    for r in right:
        groups[tuple(r[i] for i in keys_idx)][1].append(r)

    def sort_key(row):
        return tuple((v is not None, v if v is not None else 0) for v in (row[i] for i in other_idx))

    out = []
    for key, (ls, rs) in groups.items():
        ls, rs = sorted(ls, key=sort_key), sorted(rs, key=sort_key)
        for occ in range(1, max(len(ls), len(rs)) + 1):
            out.append((*key, occ, occ <= len(ls), occ <= len(rs)))
    return Counter(out)


def test_key_alignment_matches_brute_force(spark):
    l, r = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    got = Counter(tuple(x) for x in presence(align_by_key(l, r, ["k", "j"])).collect())
    assert got == brute_force_pairs(LEFT, RIGHT, [0, 1], [2, 3])


def test_hot_key_path_gives_the_same_pairs(spark):
    l, r = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    cold = compare(l, r, ["k", "j"]).report_rows().collect()
    hot = compare(l, r, ["k", "j"], CompareOptions(hot_key_rows=1)).report_rows().collect()
    assert Counter(map(tuple, cold)) == Counter(map(tuple, hot))


def test_hot_key_path_on_ledger(spark, sf001):
    cold = ledger.ledger_comparison(spark, sf001).report_rows().collect()
    hot = ledger.ledger_comparison(spark, sf001, CompareOptions(hot_key_rows=1)).report_rows().collect()
    assert Counter(map(tuple, cold)) == Counter(map(tuple, hot))


def test_cells_follow_the_rules(spark):
    l, r = spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)
    cells = {(c.k, c.j, c.occurrence, c.column_name): (c.left_value, c.right_value)
             for c in compare(l, r, ["k", "j"]).cells().collect()}
    # (2, null): 3.0 vs 3.004 rounds alike; null string matches the text 'null'.
    assert not any(k[:2] == (2, None) for k in cells)
    # key 1: rank 1 pairs (1.0, x) with (1.0, x); rank 2 pairs (1.0, x) with (2.0, Y).
    assert cells[(1, "a", 2, "v")] == ("1.00", "2.00")
    assert (1, "a", 2, "s") in cells
    # (3, c): 'NULL' against null matches.
    assert not any(k[:2] == (3, "c") for k in cells)


def test_self_comparison_is_empty(spark, sf001):
    left, _ = ledger.read_ledgers(spark, sf001)
    assert compare(left, left, ledger.KEYS).report_rows().count() == 0


def test_swapping_sides_swaps_kinds(spark, sf001):
    left, right = ledger.read_ledgers(spark, sf001)
    right = right.drop("source_system").withColumn("branch", F.col("branch").cast("int"))
    a = compare(left, right, ledger.KEYS).report_rows()
    b = compare(right, left, ledger.KEYS).report_rows()
    swap = {"LEFT_ONLY": "RIGHT_ONLY", "RIGHT_ONLY": "LEFT_ONLY", "CELL": "CELL"}
    fa = Counter((swap[r.kind], r.journal_id, r.line_no, r.occurrence, r.column_name, r.right_value, r.left_value)
                 for r in a.collect())
    fb = Counter((r.kind, r.journal_id, r.line_no, r.occurrence, r.column_name, r.left_value, r.right_value)
                 for r in b.collect())
    assert fa == fb


def test_global_ordinal_is_consecutive_for_any_partitioning(spark, sf001):
    left, _ = ledger.read_ledgers(spark, sf001)
    order = [F.col(c).asc_nulls_first() for c in left.columns]
    expected = None
    for parts in (1, 3, 16):
        rows = global_ordinal(left.repartition(parts), order, num_partitions=parts).select(
            "row_index", "journal_id", "line_no").collect()
        assert sorted(r.row_index for r in rows) == list(range(1, len(rows) + 1))
        got = sorted((r.row_index, r.journal_id, r.line_no) for r in rows)
        expected = expected or got
        assert got == expected


def test_positional_shift(spark):
    # Left lacks key 2, right lacks key 1: every position pairs different keys.
    l = spark.createDataFrame([(1, "a"), (3, "c"), (4, "d")], "k int, v string")
    r = spark.createDataFrame([(2, "b"), (3, "c"), (4, "d")], "k int, v string")
    from tallyspark import misaligned_positions
    rows = misaligned_positions(l, r, ["k"]).collect()
    assert [(x.row_index, x.left_k, x.right_k) for x in rows] == [(1, 1, 2)]


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100)
    rows = spark.range(2000).withColumn("v", F.col("id"))
    paired = align_by_key(rows, rows, ["id"]).paired
    assert paired.rdd.getNumPartitions() == 41
    assert paired.where("_l is not null and _r is not null").count() == 2000
