"""The job and task ledger: updates, audits and per-source reporting."""
