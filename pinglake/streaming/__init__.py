"""Structured Streaming: the processor, live metrics, alerts and continuously updated tables."""
