"""Store reconciliation: compare six source systems, quantify each discrepancy and identify where to fix it."""
