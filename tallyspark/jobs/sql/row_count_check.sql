-- Row counts of both ledger versions and whether they agree.
SELECT l.n AS left_rows, r.n AS right_rows, l.n = r.n AS equal
FROM (SELECT count(*) AS n FROM ledger_left) l, (SELECT count(*) AS n FROM ledger_right) r
