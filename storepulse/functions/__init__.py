"""Column helpers: country normalisation and exact half-up ratios."""
