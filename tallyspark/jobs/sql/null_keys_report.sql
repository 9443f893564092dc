-- Journals holding rows with a null line_no, per side.
SELECT side, journal_id, null_key_rows, journal_rows FROM (
  SELECT 'left' AS side, journal_id, count(*) FILTER (WHERE line_no IS NULL) AS null_key_rows, count(*) AS journal_rows
  FROM ledger_left GROUP BY journal_id
  UNION ALL
  SELECT 'right' AS side, journal_id, count(*) FILTER (WHERE line_no IS NULL), count(*)
  FROM ledger_right GROUP BY journal_id
) WHERE null_key_rows > 0
