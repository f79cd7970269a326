"""DataFrame -> DataFrame operators of the encounter jobs and their reports."""
