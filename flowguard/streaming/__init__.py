"""Streaming jobs for the live feed. Each recovers from restarts without data loss or double counting."""
