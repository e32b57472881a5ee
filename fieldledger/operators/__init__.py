"""DataFrame-to-DataFrame operators on reports, payments, calls and surveys."""
