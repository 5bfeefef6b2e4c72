"""Structured Streaming forms of the jobs: checkpointed sources, watermarks, keyed state and
idempotent sinks. Each stream's batch twin in ``eventide.plans`` defines its expected result."""
