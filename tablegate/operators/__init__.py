"""Generic DataFrame operators: conform, rules, checks, KPIs, lookups, dedup, quantiles, profiles."""
