"""Column expressions: validity, order totals, alert text, timestamps, decoding and the ingress contract."""
