"""DataFrame-to-DataFrame operators built from Spark column expressions and pandas UDFs."""
