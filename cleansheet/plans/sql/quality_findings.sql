SELECT * FROM run_findings
