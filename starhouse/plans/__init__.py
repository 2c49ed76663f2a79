"""The sales warehouse composed from the generic operators: silver, gold, analytics, reports, checks."""
