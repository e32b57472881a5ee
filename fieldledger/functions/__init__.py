"""Column expressions: ids, date parsing, phone text, payouts, ranking keys."""
