"""DataFrame operators of the report: segments, ledger, recharges, games and checks."""
