"""Time-of-use billing: tariffs, prices, bills, fees and settlement."""
