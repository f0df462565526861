"""Structured Streaming jobs over rows that keep arriving as files.

* ``transactions`` — validation into clean and quarantine tables, monthly
  volumes and per-investor SIP state.
* ``nav`` — each scheme's latest NAV, and live ingestion into the NAV store.
* ``changelog`` — the idempotent sink the stateful jobs write through.

Every job takes a checkpoint folder; restarting with the same folder resumes
where the last committed micro-batch ended, so rows are neither lost nor
counted twice.
"""
