"""Execution patterns shared by the operators: checkpointing, skew handling, edge partitioning."""
