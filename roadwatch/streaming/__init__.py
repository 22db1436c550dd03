"""Structured Streaming jobs: watermarked windows over a report feed, and landing-file streams."""
