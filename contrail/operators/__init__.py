"""General DataFrame operators the flight jobs are composed of."""
