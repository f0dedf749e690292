"""Models of churn, payment failure, usage patterns and plan changes."""
