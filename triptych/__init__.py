"""Spark analytics for drawing records, link graphs and football match feeds."""
