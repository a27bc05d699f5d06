"""Structured Streaming jobs over a landing folder that receives one drop at a time."""
