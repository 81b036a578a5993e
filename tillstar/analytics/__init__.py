"""Analytical reports on the star schema that supplement the twenty data marts."""
