"""Batch jobs: each reads its input, runs the analyses and writes tables to a folder."""
