-- How many position-paired rows carry different keys.
WITH l AS (SELECT row_number() OVER (ORDER BY journal_id NULLS FIRST, line_no NULLS FIRST) AS i, journal_id, line_no FROM ledger_left),
     r AS (SELECT row_number() OVER (ORDER BY journal_id NULLS FIRST, line_no NULLS FIRST) AS i, journal_id, line_no FROM ledger_right),
     p AS (SELECT l.i, l.journal_id IS NOT DISTINCT FROM r.journal_id AND l.line_no IS NOT DISTINCT FROM r.line_no AS same_key
           FROM l JOIN r ON l.i = r.i)
SELECT count(*) AS pairs, count(*) FILTER (WHERE NOT same_key) AS misaligned_pairs,
       min(i) FILTER (WHERE NOT same_key) AS first_misaligned_index,
       (SELECT count(*) FROM ledger_left) AS left_rows, (SELECT count(*) FROM ledger_right) AS right_rows
FROM p
