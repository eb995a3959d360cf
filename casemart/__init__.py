"""Spark pipeline that loads daily regional case reports into a validated star schema."""

__version__ = "0.1.0"
