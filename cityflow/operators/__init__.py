"""DataFrame -> DataFrame operators: feed normalisers, latest state, aggregates, layers."""
