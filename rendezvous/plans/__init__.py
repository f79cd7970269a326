"""The encounter jobs as Spark plans, and ready-made runs over a folder of tables."""
