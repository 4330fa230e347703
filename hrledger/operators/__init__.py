"""DataFrame-to-DataFrame operators: cleaning, folding, joining, history, gates, control and reports."""
