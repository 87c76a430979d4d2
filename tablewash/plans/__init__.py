"""Ready-made jobs and reports for the layoffs and retail feeds."""
