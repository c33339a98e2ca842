"""Streams: purchase routing per micro-batch, event counting, drains, the raw log and distinct users."""
