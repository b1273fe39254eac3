"""Plans: the retail model over the raw tables and the queries answered on it."""
