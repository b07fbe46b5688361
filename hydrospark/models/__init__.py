"""Predictive models built with Spark ML and evaluated on a time-based train/test split."""
