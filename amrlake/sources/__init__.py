"""Reading the landing zone and writing published tables."""
