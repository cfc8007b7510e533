"""Reports on trips, monthly files, the fleet and the booking site."""
