"""DataFrame → DataFrame operators. Batch forms use built-in expressions only, unless stated."""
