"""Operators of salescast."""
