"""Structured Streaming jobs: the outbox relay, the result fan-in and the
training-job table merge, each checkpointed so a restart resumes where it
stopped."""
