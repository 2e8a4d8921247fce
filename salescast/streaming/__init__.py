"""Streaming of salescast."""
