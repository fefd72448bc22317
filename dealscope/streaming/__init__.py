"""Streaming jobs: the current-page table and per-deal reports kept up to date as data arrives."""
