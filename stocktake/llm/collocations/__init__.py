"""Find phrases whose words co-occur more often than by chance; `mining` is the entry point."""
