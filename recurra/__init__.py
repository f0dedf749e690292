"""Revenue, churn and billing analytics for subscription businesses, on Apache Spark."""
