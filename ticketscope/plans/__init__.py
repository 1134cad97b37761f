"""The shop's analytical products, cleaning steps and batch jobs."""
