"""Jobs that take tables or paths, compose operators, and write the results."""
