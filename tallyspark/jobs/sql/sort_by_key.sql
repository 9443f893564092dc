-- Where each key's block starts in the right ledger sorted by key, and its copies.
WITH c AS (SELECT journal_id, line_no, count(*) AS copies FROM ledger_right GROUP BY journal_id, line_no)
SELECT journal_id, line_no,
       1 + coalesce(sum(copies) OVER (ORDER BY journal_id NULLS FIRST, line_no NULLS FIRST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_index,
       copies
FROM c
