"""Reusable column expressions: time, moods, text cleaning and screening."""
