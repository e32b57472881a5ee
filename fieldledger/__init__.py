"""fieldledger: Spark jobs for field-reporting programmes.

Community health workers text in one report per patient visit. The library
cleans and deduplicates those reports, follows phone-number changes, attaches
roster and end-date data, repairs hand-typed dates, flags call-center outcomes,
computes capped monthly payouts, samples reports for verification calls and
reconciles them with survey answers. Every step is a DataFrame transformation
that Catalyst plans and Spark runs across a cluster.
"""

__all__ = ["config", "schemas"]
