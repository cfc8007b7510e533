"""Models trained on the cleaned trips: tariff, duration, demand and zone types."""
