"""Restartable batch jobs that read edge lists and write results as text files."""
