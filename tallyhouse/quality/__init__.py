"""Data quality: the test suite that runs after each rebuild, and audits that report violations and their locations."""
