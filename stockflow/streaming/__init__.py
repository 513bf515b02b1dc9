"""Structured Streaming jobs over the request stream and the ledger."""
