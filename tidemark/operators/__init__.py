"""DataFrame -> DataFrame steps: rules, joins, profiles, reports and checks."""
