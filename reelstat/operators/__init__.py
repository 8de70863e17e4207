"""DataFrame operators: the star-schema model, metrics, checks and monitors."""
