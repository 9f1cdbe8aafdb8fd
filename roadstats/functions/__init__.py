"""Column expressions: exact predicates and code lists, text search and
normalisation, vehicle-number shape, age bands and UTC calendar parts."""
