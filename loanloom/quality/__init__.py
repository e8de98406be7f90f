"""Data profiling, cleaning rules and audits for the loan register."""
