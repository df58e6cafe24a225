"""DataFrame operators: dedup, rules, calendars, fills, numbering, statistics."""
