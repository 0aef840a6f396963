"""The vectorised steps that run inside tasks, each on one bounded piece of a table."""
