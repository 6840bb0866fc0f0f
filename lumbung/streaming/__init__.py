"""Structured Streaming jobs: the address file-drop stream."""
