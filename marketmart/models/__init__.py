"""Predictive models. Those with a cutoff train only on data before it and score data after it."""
