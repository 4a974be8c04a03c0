"""Prepare, profile, test and segment large property, customer and bill tables on Spark."""
