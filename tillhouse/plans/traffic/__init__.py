"""Page view analytics: windowed aggregates, visits, user journeys and approximate metrics."""
