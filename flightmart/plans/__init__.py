"""Table builders, loaders and reports of the flight warehouse."""
