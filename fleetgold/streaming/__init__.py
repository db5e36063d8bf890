"""File-stream jobs that keep keyed tables current, with checkpointed state."""
