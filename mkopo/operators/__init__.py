"""DataFrame-to-DataFrame operators of the portfolio reports."""
