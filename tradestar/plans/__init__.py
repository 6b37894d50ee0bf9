"""Plans: the mart build and the analytical queries."""
