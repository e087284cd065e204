"""Structured Streaming jobs: continuous audit capture and an always-current payout mart."""
