-- The left ledger numbered in key order; rows sharing a key get consecutive numbers.
SELECT row_number() OVER (ORDER BY journal_id NULLS FIRST, line_no NULLS FIRST) AS row_index, journal_id, line_no
FROM ledger_left
