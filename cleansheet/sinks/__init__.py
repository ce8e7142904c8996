"""Output sinks: Parquet tables and views, the data quality findings ledger, and relational databases."""
