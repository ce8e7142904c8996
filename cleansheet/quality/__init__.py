"""Data quality audits that diagnose problems in an extract, beyond the counts that a load reports."""
