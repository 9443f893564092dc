-- Each key's copies paired k-th with k-th: which sides hold each occurrence.
WITH l AS (SELECT journal_id, line_no, count(*) AS n FROM ledger_left GROUP BY ALL),
     r AS (SELECT journal_id, line_no, count(*) AS n FROM ledger_right GROUP BY ALL),
     k AS (SELECT coalesce(l.journal_id, r.journal_id) AS journal_id, coalesce(l.line_no, r.line_no) AS line_no,
                  coalesce(l.n, 0) AS nl, coalesce(r.n, 0) AS nr
           FROM l FULL JOIN r ON l.journal_id IS NOT DISTINCT FROM r.journal_id AND l.line_no IS NOT DISTINCT FROM r.line_no),
     o AS (SELECT journal_id, line_no, nl, nr, unnest(range(1, greatest(nl, nr) + 1)) AS occurrence FROM k)
SELECT journal_id, line_no, CAST(occurrence AS INTEGER) AS occurrence, occurrence <= nl AS in_left, occurrence <= nr AS in_right
FROM o
