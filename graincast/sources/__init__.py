"""Read inputs, publish outputs, and manage the tables and scratch storage used by jobs."""
