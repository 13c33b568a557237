"""Structured Streaming jobs over the patient-event topic."""
