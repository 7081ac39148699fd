"""DataFrame -> DataFrame operators: landing, star schema, league, player, prediction, monitoring."""
