"""Models trained on ranks, degrees and route costs."""
