-- The key columns of every left row.
SELECT journal_id, line_no FROM ledger_left
