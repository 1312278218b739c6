"""DataFrame-to-DataFrame operators of the customer platform."""
