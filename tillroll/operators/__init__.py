"""DataFrame → DataFrame operators: cleaning, keys, loads, metrics, mining."""
