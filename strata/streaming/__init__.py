"""Incremental jobs on Structured Streaming: each run processes only newly
landed files, keeps its progress in a checkpoint, and stops once caught up
(``trigger(availableNow=True)``), so a scheduler can run it as a batch job."""
