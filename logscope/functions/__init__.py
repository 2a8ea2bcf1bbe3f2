"""Column expressions: log grammars, time helpers, labels and ratios."""
