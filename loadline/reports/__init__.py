"""Read-only reports on the history, the roster, the pools, the plans and the receipts."""
