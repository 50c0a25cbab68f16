"""Continuous loading of visit deliveries with Structured Streaming."""
