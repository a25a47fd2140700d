"""Predictive models. Each is trained on data before a cutoff and reports predictions alongside the later actuals."""
