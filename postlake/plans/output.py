"""Subdirectories of a collection's output folder, alongside the lake prefix."""

LEDGER_DIR = "ledger"
CAPTURES_DIR = "responses.parquet"
FETCHER_CALLS_DIR = "fetcher_calls"
SUMMARIES_DIR = "summaries"
PURGE_NOTICES_DIR = "_purges"
