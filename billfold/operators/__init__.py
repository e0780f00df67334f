"""Publisher- and path-agnostic DataFrame transformations. Lookups are passed in as DataFrames."""
