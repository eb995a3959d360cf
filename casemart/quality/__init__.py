"""Data quality checks and profiling for deliveries and warehouse tables."""
