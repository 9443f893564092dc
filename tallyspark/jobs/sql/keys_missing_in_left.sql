-- Right rows whose key has no equal key on the left; a null key part never matches.
SELECT r.journal_id, r.line_no
FROM ledger_right r
WHERE NOT EXISTS (SELECT 1 FROM ledger_left l WHERE l.journal_id = r.journal_id AND l.line_no = r.line_no)
