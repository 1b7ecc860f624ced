"""Spokecast: profile, model and forecast hourly demand at cycle-hire stations on Spark."""

__version__ = "0.1.0"
