"""Structured Streaming jobs over readings arriving in ``received_at`` order."""
