-- Keys with more than one row on a side: copies and distinct row contents.
WITH l AS (SELECT journal_id, line_no, count(*) AS copies FROM ledger_left GROUP BY ALL HAVING count(*) > 1),
     ld AS (SELECT journal_id, line_no, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ledger_left) GROUP BY ALL),
     r AS (SELECT journal_id, line_no, count(*) AS copies FROM ledger_right GROUP BY ALL HAVING count(*) > 1),
     rd AS (SELECT journal_id, line_no, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ledger_right) GROUP BY ALL)
SELECT 'left' AS side, l.journal_id, l.line_no, l.copies, ld.distinct_rows
FROM l JOIN ld ON l.journal_id IS NOT DISTINCT FROM ld.journal_id AND l.line_no IS NOT DISTINCT FROM ld.line_no
UNION ALL
SELECT 'right', r.journal_id, r.line_no, r.copies, rd.distinct_rows
FROM r JOIN rd ON r.journal_id IS NOT DISTINCT FROM rd.journal_id AND r.line_no IS NOT DISTINCT FROM rd.line_no
