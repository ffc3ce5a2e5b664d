"""Relational operators: DataFrame -> DataFrame steps of the selection jobs."""
