"""Pure DataFrame transformations from staging tables to star schema fact and dimension tables."""
