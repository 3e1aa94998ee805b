"""Data quality audits that report all violations as rows instead of failing on the first."""
