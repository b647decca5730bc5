"""Data quality gates, audits and drift checks. Each returns a report; failure handling is left to the calling job."""
