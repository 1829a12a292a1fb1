"""Idempotent, resumable sinks: tables, report documents and the raw sample store."""
