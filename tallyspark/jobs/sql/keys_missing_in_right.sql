-- Left rows whose key has no equal key on the right; a null key part never matches.
SELECT l.journal_id, l.line_no
FROM ledger_left l
WHERE NOT EXISTS (SELECT 1 FROM ledger_right r WHERE r.journal_id = l.journal_id AND r.line_no = l.line_no)
