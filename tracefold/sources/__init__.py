"""Reading and writing tables: landing files, packet store, feature store, ledger."""
