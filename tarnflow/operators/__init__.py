"""DataFrame operators of the footpath pipeline."""
