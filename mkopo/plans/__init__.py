"""Report plans: the portfolio facade, whole report runs and one job per report."""
