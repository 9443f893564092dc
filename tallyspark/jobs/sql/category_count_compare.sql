-- Rows per currency, case ignored, on both sides.
WITH l AS (SELECT upper(currency) AS currency, count(*) AS n FROM ledger_left GROUP BY 1),
     r AS (SELECT upper(currency) AS currency, count(*) AS n FROM ledger_right GROUP BY 1)
SELECT coalesce(l.currency, r.currency) AS currency, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows,
       coalesce(r.n, 0) - coalesce(l.n, 0) AS delta
FROM l FULL JOIN r ON l.currency IS NOT DISTINCT FROM r.currency
