"""Table-level operators: typing, vocabulary roll-up, interval merge, eras, reports."""
