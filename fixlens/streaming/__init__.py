"""Structured Streaming jobs: keeping the current issues and the bug-commit
links up to date as exported records arrive, with checkpoints so that a
restarted job neither loses nor repeats work."""
