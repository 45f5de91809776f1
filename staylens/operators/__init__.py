"""DataFrame-to-DataFrame operators: cleaning, quality, modelling and statistics."""
