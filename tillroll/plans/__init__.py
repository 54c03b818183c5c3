"""Layer builds and the registered jobs that run them over input tables."""
