"""Column expressions for business rules, using built-in Spark functions except for the NFKC pandas UDF."""
