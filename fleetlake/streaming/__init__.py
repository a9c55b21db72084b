"""Structured Streaming jobs: load new landing files and keep tables current as they arrive.

Each job runs with ``trigger(availableNow=True)``: a start processes every
file not yet processed and stops, and its progress lives in the checkpoint
folder, so the next start resumes exactly where the last one ended.
"""
