"""Predictive models, each fitted in Spark on its full training set, with no data past the cutoff."""
