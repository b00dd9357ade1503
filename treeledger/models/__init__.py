"""Models trained on the catalog and the import ledger."""
