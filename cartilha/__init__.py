"""Cartilha: a Bronze/Silver/Gold data lake for annual school literacy assessments, built on Spark."""

__version__ = "0.1.0"
