-- Whether (journal_id, line_no) identifies rows on each side.
WITH k AS (
  SELECT 'left' AS side, journal_id, line_no, count(*) AS n FROM ledger_left GROUP BY journal_id, line_no
  UNION ALL
  SELECT 'right', journal_id, line_no, count(*) FROM ledger_right GROUP BY journal_id, line_no
)
SELECT side, sum(n) AS rows, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       sum(n) - count(*) AS surplus_rows, coalesce(sum(n) FILTER (WHERE line_no IS NULL), 0) AS null_key_rows,
       count(*) FILTER (WHERE n > 1) = 0 AND coalesce(sum(n) FILTER (WHERE line_no IS NULL), 0) = 0 AS "unique"
FROM k GROUP BY side
