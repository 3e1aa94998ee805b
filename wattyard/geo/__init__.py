"""Geospatial processing for stations: provinces, search, neighbours and display coordinates."""
