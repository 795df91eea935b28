"""Collection runs: plan tasks from keyword lists and settings, load the data lake and finalize the ledger."""
