"""Runnable jobs: each takes (spark, base_dir), reads the raw tables under
``base_dir``, runs operators and writes outputs, and returns the result."""
