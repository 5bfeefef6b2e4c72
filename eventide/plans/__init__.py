"""End-to-end jobs. Each job function takes ``(spark, base)``, ``base`` being the folder that
holds the input tables, and returns the job's result as a DataFrame (nothing is collected)."""
