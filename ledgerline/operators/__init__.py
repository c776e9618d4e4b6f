"""Pure DataFrame -> DataFrame operators: cleaning, metrics, reports and quality checks."""
