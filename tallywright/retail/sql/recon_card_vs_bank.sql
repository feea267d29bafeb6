SELECT * EXCLUDE (run) FROM card_reconciliation_runs WHERE run = 2
