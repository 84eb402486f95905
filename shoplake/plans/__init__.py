"""Layer builders, stage jobs and SQL models."""
