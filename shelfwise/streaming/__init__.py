"""Structured Streaming jobs: records arrive as files in a folder; every job keeps its progress in a
checkpoint folder, so a stopped job restarted on the same checkpoint neither loses nor doubles records."""
