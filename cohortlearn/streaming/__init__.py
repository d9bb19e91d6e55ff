"""Structured Streaming jobs: typed event ingest and keyed tables kept current
from arriving events, deaths and agent observations."""
