"""DataFrame-to-DataFrame operators: parsing, counting, reports, time series."""
