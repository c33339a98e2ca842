"""Readers, topic streams, batch-keyed zones, snapshot tables, outbox delivery, JDBC and generators."""
