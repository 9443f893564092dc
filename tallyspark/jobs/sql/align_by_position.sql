-- Rows of both versions paired by their position in key order.
WITH l AS (SELECT row_number() OVER (ORDER BY journal_id NULLS FIRST, line_no NULLS FIRST) AS i, journal_id, line_no FROM ledger_left),
     r AS (SELECT row_number() OVER (ORDER BY journal_id NULLS FIRST, line_no NULLS FIRST) AS i, journal_id, line_no FROM ledger_right)
SELECT l.i AS row_index, l.journal_id AS left_journal_id, l.line_no AS left_line_no,
       r.journal_id AS right_journal_id, r.line_no AS right_line_no,
       l.journal_id IS NOT DISTINCT FROM r.journal_id AND l.line_no IS NOT DISTINCT FROM r.line_no AS same_key
FROM l JOIN r ON l.i = r.i
