"""Operators that turn a raw document corpus into training data for language models."""

from revlens.session import ship_by_value

ship_by_value(__name__)
