"""Jobs of (spark, data root), one per query, with the DuckDB SQL that states the exact results."""
