"""Plans: jobs that read the inputs, compose operators and publish tables."""
