"""Dataset-agnostic DataFrame operators that tolerate heavily skewed keys."""
