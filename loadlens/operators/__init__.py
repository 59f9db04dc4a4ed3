"""DataFrame operators the report jobs are composed of."""
