"""Incremental jobs: a Structured Streaming daily-revenue table and a resumable
per-upload KPI upsert.  Both keep their progress under the shared checkpoint folder."""
