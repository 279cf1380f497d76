"""Spatial jobs that match requests to geographic areas and to nearby requests."""
