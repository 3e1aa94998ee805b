"""Next-day load and occupancy forecasts for stations, trained on historical sessions."""
