"""DataFrame operators of the warehouse: relational helpers, cleaning, star
construction, validation, profiling and reports."""
