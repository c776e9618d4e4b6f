"""Reading landed tables, landing new pulls, and writing Silver, Gold and serving tables."""
